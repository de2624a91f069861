"""Store token ids in binary shards, with one zstandard frame per document.

All frames share one dictionary trained on serialized id arrays, so even short documents compress well, and
reading a document takes one seek and one small frame. A store has this directory layout:

    shards/*.zst     frames of little-endian ids, in ascending order of doc_id within and across shards
    dictionary.bin   the shared dictionary
    index/           Parquet: doc_id, shard, offset and size of the frame, start (global token offset), n_tokens
    manifest.json    the id width, the end id and the dictionary's SHA-256; written last

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is recorded in the
index. The store can be on any file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tickframe.files import HadoopFileSystem
from tickframe.llm.arrays import sizes_to_bounds, from_binary, run_bounds, to_binary
from tickframe.llm.batches import map_texts
from tickframe.llm.corpus import deduplicate_texts, filter_by_ids
from tickframe.llm.tokenizing import SLICE_BYTES, TextEncoder
from tickframe.session import materialize

_INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, size long, start long, n_tokens long"
)
_SAMPLED_TEXT_BYTES = 8192
_TOKENS_PER_READ = 2_000_000


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 112 * 1024,
    max_training_docs: int = 2000,
) -> None:
    """Tokenize each text, append ``end_id``, and write a token store to ``path``, which must not exist.

    The dictionary is trained on at most ``max_training_docs`` short documents. A null or empty text is
    stored as just ``end_id``. Documents are deduplicated by id, and rows with a null id are dropped.
    """
    uri = HadoopFileSystem(docs.sparkSession, path).uri(path)
    fs, root = FileSystem.from_uri(uri)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(path)
    texts = deduplicate_texts(docs)
    encoder = TextEncoder.shared(docs.sparkSession, tokenizer_path)
    id_type = (
        "<u2"
        if max(end_id, *encoder.value.tokenizer.get_vocab().values()) < 2**16
        else "<u4"
    )
    serialize = partial(_serialize, encoder, end_id, id_type)

    sampled_ids = materialize(
        texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_training_docs)
    )
    sample = filter_by_ids(texts, sampled_ids).where(
        octet_length("text") <= _SAMPLED_TEXT_BYTES
    )
    examples = (
        map_texts(sample, lambda batch: [serialize(batch)[0]], "ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    dictionary = _train_dictionary(sorted(examples), dictionary_bytes)

    def compress(batch: pa.RecordBatch) -> tuple:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        serialized, n_tokens = serialize(batch)
        return (
            batch["doc_id"],
            n_tokens,
            [compressor.compress(ids) for ids in serialized.to_pylist()],
        )

    # Materialize the frames first because range partitioning reads its input twice.
    frames = materialize(
        map_texts(
            texts, compress, "doc_id long, n_tokens long, frame binary", SLICE_BYTES
        )
    )
    fs.create_dir(f"{root}/shards")
    sorted_frames = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    entries = materialize(
        sorted_frames.mapInArrow(partial(_write_shard, uri), _INDEX_SCHEMA)
    )
    _with_global_starts(entries).write.parquet(f"{path}/index")

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    for name, content in (
        ("dictionary.bin", dictionary),
        ("manifest.json", json.dumps(manifest).encode()),
    ):
        with fs.open_output_stream(f"{root}/{name}") as file:
            file.write(content)


def read_tokens(
    spark: SparkSession, path: str, condition: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32) from a token store.

    ``condition`` filters the index, so only matching frames are read. Raises ``ValueError`` if the dictionary's
    checksum does not match the manifest.
    """
    uri = HadoopFileSystem(spark, path).uri(path)
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{root}/manifest.json") as file:
        manifest = json.loads(file.read())
    with fs.open_input_stream(f"{root}/dictionary.bin") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"The dictionary in {path} does not match its manifest.")

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    filtered_index = index if condition is None else index.where(condition)
    # Set the partition count explicitly: index rows are small but expensive to process.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        filtered_index.repartition(n_partitions, "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_frames, uri, dictionary, manifest["id_type"]),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def _serialize(
    encoder: Broadcast, end_id: int, id_type: str, batch: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    ids, bounds = encoder.value.encode(batch["text"], end_id)
    return to_binary(ids.astype(id_type), bounds), np.diff(bounds)


def _train_dictionary(examples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, examples).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to using the examples as a raw-content dictionary.
        return b"".join(examples)[:size]


def _write_shard(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to one shard and yield their index rows, with ``start`` relative to the shard."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, root = FileSystem.from_uri(uri)
    shard = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex[:12]}.zst"
    token_offset = 0
    with fs.open_output_stream(f"{root}/shards/{shard}", compression=None) as file:
        for batch in chain([first_batch], batches):
            data, bounds = from_binary(batch["frame"])
            starts = token_offset + sizes_to_bounds(batch["n_tokens"].to_numpy())
            entries = {
                "doc_id": batch["doc_id"],
                "shard": pa.repeat(shard, len(batch)),
                "offset": file.tell() + bounds[:-1],
                "size": np.diff(bounds),
                "start": starts[:-1],
                "n_tokens": batch["n_tokens"],
            }
            file.write(data)
            token_offset = starts[-1]
            yield pa.record_batch(entries)


def _with_global_starts(entries: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The unpartitioned window has only one row per shard."""
    shards = entries.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("tokens")
    )
    shard_offset = F.sum("tokens").over(Window.orderBy("first_id")) - col("tokens")
    with_offsets = entries.join(
        shards.select("shard", shard_offset.alias("earlier")), "shard"
    )
    return (
        with_offsets.withColumn("start", col("start") + col("earlier"))
        .select(entries.columns)
        .sortWithinPartitions("doc_id")
    )


def _read_frames(
    uri: str, dictionary: bytes, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for entries in chain.from_iterable(map(_group_adjacent_frames, batches)):
        frame_bounds = sizes_to_bounds(entries["size"].to_numpy())
        with fs.open_input_file(f"{root}/shards/{entries['shard'][0]}") as file:
            data = file.read_at(frame_bounds[-1], entries["offset"][0].as_py())
        ids = [
            np.frombuffer(decompressor.decompress(data[start:end]), id_type)
            for start, end in pairwise(frame_bounds)
        ]
        n_tokens = np.array([len(doc_tokens) for doc_tokens in ids])
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": entries["start"],
                "n_tokens": n_tokens,
                "ids": to_binary(
                    np.concatenate(ids, dtype="<u4"), sizes_to_bounds(n_tokens)
                ),
            }
        )


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into size-bounded runs of contiguous frames that can each be fetched in one read."""
    shard = entries["shard"].dictionary_encode().indices.to_numpy()
    gaps = (
        entries["offset"].to_numpy() - sizes_to_bounds(entries["size"].to_numpy())[:-1]
    )
    chunk_ids = np.cumsum(entries["n_tokens"].to_numpy()) // _TOKENS_PER_READ
    return (
        entries[start:end]
        for start, end in pairwise(run_bounds(shard, gaps, chunk_ids))
    )
