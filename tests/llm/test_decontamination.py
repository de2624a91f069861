import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, make_random_text
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.decontamination import MatchSettings, drop_contaminated, find_leaks
from tickframe.llm.simhash import HammingIndex, SlidingSimHash
from tickframe.session import create_small_df

BENCHMARK_ITEMS = {
    n_words: make_random_text(n_words, n_words)
    for n_words in (5, 6, 9, 14, 20, 33, 47, 60, 400)
}


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def brute_force_leaks(texts, items):
    def get_shingles(words):
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    item_counts = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    similarities = {}
    shingles_by_doc = [get_shingles(text) for text in texts]
    for item_id, item in enumerate(items):
        weights = {
            shingle: math.log1p(len(items) / item_counts[shingle])
            for shingle in get_shingles(item)
        }
        window_size = len(item) + 2 * (len(item) // 2) - 4
        for doc_id, shingles in enumerate(shingles_by_doc):
            if weights.keys() & shingles:
                overlaps = (
                    weights.keys() & shingles[start : start + window_size]
                    for start in range(len(shingles))
                )
                max_weight = max(
                    math.fsum(map(weights.get, overlap)) for overlap in overlaps
                )
                similarities[doc_id, item_id] = max_weight / math.fsum(weights.values())
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (11, 4), (8, 3)])
def test_hamming_index_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    probes = np.repeat(fingerprints, 20) ^ np.packbits(
        rng.random((6000, 64)) < radius / 64
    ).view(np.uint64)
    expected = (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius).nonzero()
    assert np.array_equal(
        HammingIndex(fingerprints, radius, blocks).within_radius(probes), expected
    )


@pytest.mark.parametrize(("window", "stride"), [(1, 1), (13, 3), (255, 63)])
def test_sliding_simhash_matches_bitwise_majority(window, stride):
    features = np.random.default_rng(1).integers(2**64, size=2000, dtype=np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        bits[start : start + window].mean(axis=0) > 0.5
        for start in range(0, 2001 - window, stride)
    ]
    assert np.array_equal(
        SlidingSimHash(features).fingerprints(window, stride),
        np.packbits(majority_bits).view(np.uint64),
    )


@pytest.mark.parametrize("shard_words", [100_000, 200])
def test_finds_exact_copies_at_any_offset_without_false_positives(spark, shard_words):
    cases = [
        (item_id, offset)
        for item_id in BENCHMARK_ITEMS
        for offset in (*range(14), 32_760)
    ]
    leaked_rows = [
        (
            n,
            f"{make_random_text(1000 + n, offset)} {BENCHMARK_ITEMS[item_id]} {make_random_text(n + 5000, n % 3)}",
        )
        for n, (item_id, offset) in enumerate(cases)
    ]
    words = BENCHMARK_ITEMS[60].split()
    clean_rows = [
        (800, " ".join(words[:30])),
        (801, " ".join(words[30:])),
        (802, " ".join(words[::-1])),
        *EDGE_CASE_ROWS,
    ]
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (60, BENCHMARK_ITEMS[60]),
            (1, "One"),
            (2, ""),
            (3, None),
        ],
    )

    leaks = find_leaks(
        documents(spark, leaked_rows + clean_rows),
        items,
        MatchSettings(shard_words=shard_words),
    )

    assert sorted(map(tuple, leaks.drop("text_hash").collect())) == [
        (n, *case, 1.0) for n, case in enumerate(cases)
    ]


def test_drops_reformatted_and_edited_copies_and_keeps_other_rows(spark):
    prompt = make_random_text(7, 40)
    items = benchmark(
        spark,
        [
            (None, BENCHMARK_ITEMS[60]),
            *((n, f"{prompt} {make_random_text(2000 + n, 8)}") for n in range(30)),
        ],
    )
    leaked_texts = [
        BENCHMARK_ITEMS[60].upper().replace(" ", ",\n"),
        *(replace_words(BENCHMARK_ITEMS[60], i) for i in range(0, 60, 4)),
    ]
    docs = documents(
        spark,
        [
            *enumerate(leaked_texts),
            (None, BENCHMARK_ITEMS[60]),
            (0, prompt),
            (99, replace_words(BENCHMARK_ITEMS[60], 10, 25, 40)),
            *EDGE_CASE_ROWS,
        ],
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == 2 + len(
        EDGE_CASE_ROWS
    )


def test_leaks_with_inserted_moved_and_repeated_words_match_brute_force(spark):
    rng = np.random.default_rng(2)
    items = [
        make_random_text(3000 + size, size).split()
        for size in (5, 12, 25, 33, 42, 60, 130)
    ]
    items += [
        f"{make_random_text(7, 30)} {make_random_text(4000 + n, 12)}".split()
        for n in range(3)
    ]
    texts = []
    for item in items:
        middle = len(item) // 2
        variants = [
            item[middle:] + item[:middle],
            item[:middle] * 4,
            item[:middle] * 5 + item,
        ]
        for n_inserted in (1, 3, 5, 10, 20, len(item), len(item) + 3, 2 * len(item)):
            for positions in (
                [middle],
                *(rng.integers(len(item), size=count) for count in (1, 1, 2, 3, 5)),
            ):
                variant = list(item)
                for position in sorted(positions, reverse=True):
                    variant[position:position] = make_random_text(
                        int(rng.integers(10_000, 20_000)), n_inserted
                    ).split()
                variants.append(variant)
        for n, variant in enumerate(variants):
            texts.append(
                make_random_text(500 + n, n % 13).split()
                + variant
                + make_random_text(700 + n, n % 3).split()
            )
    expected = brute_force_leaks(texts, items)

    leaks = find_leaks(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        benchmark(spark, enumerate(map(" ".join, items))),
    ).collect()

    assert len(leaks) == len(expected) and 0 < len(expected) < len(texts)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected)


def test_empty_input_produces_no_leaks(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    expected = {
        row.doc_id: any(item in row.text for item in items)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    } == expected
