"""Readers for the standard CSV dialect: optional double quotes, embedded quotes doubled, whitespace preserved."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.documents import padded

# By default, Spark treats backslash and NUL as escapes and trims whitespace on write, all of which alter field values.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def to_literal_path(file_uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters so that it matches only that file."""
    return re.sub(r"([][{}*?\\])", r"\\\1", unquote(file_uri))


def read_by_position(spark: SparkSession, path: str | list[str], ddl: str) -> DataFrame:
    """Read CSV files, applying the schema by position and skipping the header. A malformed line fails the job.

    Multiline records are not supported, which lets Spark split a large file across tasks.
    """
    return spark.read.options(**CSV_OPTIONS).schema(ddl).csv(path)


def read_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header. Fields may be multiline, so files are not splittable.

    All files must have the same header; a mismatch fails the job instead of misaligning columns.
    """
    # Set the line separator explicitly; with auto-detection, the parser also rewrites line breaks inside fields.
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep=line_sep, enforceSchema=False
    ).csv(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a movie catalog and add any missing columns. The ID column may be named ``id`` or ``movie_id``."""
    raw_df = read_by_header(spark, path)
    return padded(
        raw_df
        if "movie_id" in raw_df.columns
        else raw_df.withColumnRenamed("id", "movie_id")
    )
