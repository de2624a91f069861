import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    deduplicate_rows,
    reference_token_ids,
    make_random_text,
)
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.token_store import read_tokens, write_tokens
from tickframe.llm.tokenizing import TextEncoder


def expected_store(rows):
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 2], "<u4")
        for doc_id, text in deduplicate_rows(rows).items()
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets, strict=False)
    ]


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [*EDGE_CASE_ROWS, *((n, make_random_text(n, n % 40)) for n in range(400))],
    ],
)
def test_store_round_trips_token_ids(spark, tmp_path, many_shards, rows):
    write_tokens(
        documents(spark, rows),
        f"file://{tmp_path}/store",
        queries.default_tokenizer_path(),
        end_id=2,
    )
    assert sorted(
        map(tuple, read_tokens(spark, f"{tmp_path}/store").collect())
    ) == expected_store(rows)


def test_shards_are_ordered_zstd_frames_and_require_matching_dictionary(
    spark, tmp_path, many_shards
):
    rows = [(n, make_random_text(n, 30, vocabulary=300)) for n in range(600)]
    store_dir = tmp_path / "a store"
    expected = expected_store(rows)
    write_tokens(
        documents(spark, rows),
        str(store_dir),
        queries.default_tokenizer_path(),
        end_id=2,
        dictionary_bytes=8192,
    )

    shards = [path.read_bytes() for path in sorted((store_dir / "shards").iterdir())]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.bin").read_bytes()
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        b"".join(shards), read_across_frames=True
    )
    assert len(shards) > 1
    assert np.frombuffer(reader.read(), "<u2").astype("<u4").tobytes() == b"".join(
        ids for *_, ids in expected
    )
    assert sum(map(len, shards)) < 0.9 * sum(
        len(zstandard.compress(ids)) for *_, ids in expected
    )
    assert (
        sorted(
            map(
                tuple,
                read_tokens(spark, str(store_dir), col("doc_id") % 7 == 0).collect(),
            )
        )
        == expected[::7]
    )

    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, rows),
            str(store_dir),
            queries.default_tokenizer_path(),
            end_id=2,
        )
    # Deliberately corrupt the dictionary to check that the read fails.
    (store_dir / "dictionary.bin").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(store_dir))


def test_token_shards_match_reference_tokenizer_on_sample(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*index_fields, zlib.crc32(ids)) for *index_fields, ids in expected_store(rows)
    ]
    assert (
        sorted(map(tuple, queries.token_shards(spark, sample_dir).collect()))
        == expected
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path_and_encoder(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, encoding="utf-8") as file:
        return path, TextEncoder(file.read())


@settings(deadline=None)
@example(texts=["J\u030c İ. \u0958, Été, A.B. ''s"])
@given(
    texts=st.lists(
        st.text(
            st.sampled_from("aZ's 1\n\t\x1c\x85\u00a0\u0301Σİ.")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(path_and_encoder, texts):
    path, encoder = path_and_encoder
    flat_ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    assert [list(ids) for ids in np.split(flat_ids, offsets[1:-1])] == [
        [*reference_token_ids(text, path), 2] for text in texts
    ]
