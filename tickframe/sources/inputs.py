"""Readers for input tables, stored at ``<input_dir>/<name>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.files import HadoopFileSystem
from tickframe.schemas import INPUT_SCHEMAS

_PARSED_BYTES_PER_TASK = 256 * 1024


def input_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(input_dir, name))


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table whose rows are expensive to process, such as JSON or long text.

    Text compresses so well that a few input partitions can take minutes to process. The data is repartitioned
    if the scan would leave cores idle. A table that already has enough partitions is not shuffled.
    """
    df = read_input(spark, input_dir, name)
    size_bytes = HadoopFileSystem(spark, input_dir).size(input_path(input_dir, name))
    num_partitions = min(
        size_bytes // _PARSED_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and num_partitions > df.rdd.getNumPartitions()
        else df
    )


def read_input_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a literal path to a single file, so use a glob that matches a file or a folder.
    return reader.parquet(input_path(input_dir, f"{{{name}}}"))
