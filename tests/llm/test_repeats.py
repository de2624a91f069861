import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    deduplicate_rows,
    make_random_text,
)
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.repeats import remove_repeats
from tickframe.llm.suffix_sort import HASH_BASE, sort_suffixes


def brute_force_remove_repeats(rows, length):
    seen = set()
    for doc_id, text in deduplicate_rows(rows).items():
        data = text.encode()
        windows, repeat_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                repeat_mask[start : start + length] = b"x" * length
        seen.update(windows)
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


def make_rows_with_repeats():
    rng = random.Random(0)
    passage = make_random_text(1, 70)
    fifty_chars = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        *(
            f"{make_random_text(10 + n, n % 9)} {passage} {make_random_text(500 + n, n % 5)}"
            for n in range(90)
        ),
        *(replace_words(make_random_text(2, 300), n, 2 * n) for n in range(0, 140, 7)),
        *("".join(rng.choices("ab", weights=[12, 1], k=300)) for _ in range(30)),
        *[make_random_text(3, 30)] * 20,
        *(
            "a" * 49,
            "a" * 50,
            "a" * 51,
            "a" * 70_000,
            "ab" * 200,
            "ba" * 30,
            "é" * 40,
            "ë" + "é" * 30,
        ),
        *(
            fifty_chars,
            f"<{fifty_chars}>",
            fifty_chars[:49],
            fifty_chars[:25],
            fifty_chars[25:],
            make_random_text(4, 40) * 3,
            "short",
            "short",
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("length", "hot_snippets"), [(50, 50_000), (50, 20), (7, 200)])
def test_repeat_removal_matches_brute_force_on_synthetic_data(
    spark, length, hot_snippets
):
    rows = make_rows_with_repeats()
    actual = remove_repeats(documents(spark, rows), length, hot_snippets).collect()
    assert sorted(
        (*row[:2], list(map(tuple, row.removed)), row.kept) for row in actual
    ) == list(brute_force_remove_repeats(rows, length))


def test_suffix_dedup_matches_brute_force_on_sample(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.suffix_dedup(spark, sample_dir).collect())) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows, 50)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "")],
        [(1, make_random_text(1, 50)), (2, make_random_text(2, 50))],
    ],
)
def test_documents_without_repeats_are_unchanged(spark, rows):
    actual = remove_repeats(documents(spark, rows)).collect()
    assert {row.doc_id: row.kept.decode() for row in actual} == deduplicate_rows(rows)


# With base 1 the hash is just the sum of the bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@settings(deadline=None, max_examples=60)
@given(
    text=st.text("abc", min_size=12, max_size=300),
    depth=st.integers(1, 12),
    buckets=st.integers(1, 4),
)
def test_suffix_sort_handles_hash_collisions(base, text, depth, buckets):
    starts = np.arange(len(text) - depth + 1)
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, starts % buckets, depth, base
    )

    keys = [f"{start % buckets}{text[start : start + depth]}" for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(lcp_lengths[1:]) == [
        max(0, len(os.path.commonprefix(pair)) - 1)
        for pair in zip(keys, keys[1:], strict=False)
    ]
