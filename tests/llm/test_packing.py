import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    deduplicate_rows,
    reference_token_ids,
    make_random_text,
)
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.cutting_stock import (
    solve_knapsack,
    plan_patterns,
    solve_configuration_lp,
)
from tickframe.llm.packing import split_into_pieces, pack, sequences
from tickframe.session import create_small_df


def expected_pieces(rows, capacity):
    for doc_id, text in deduplicate_rows(rows).items():
        token_ids = np.array([*reference_token_ids(text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                piece := token_ids[start : start + capacity]
            ), piece.tobytes()


def count_gapless_sequences(packed_rows, capacity):
    spans_by_sequence = defaultdict(list)
    for row in packed_rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in spans_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(spans_by_sequence)


@given(st.lists(st.integers(0, 30), min_size=7, max_size=7).filter(any))
def test_knapsack_matches_brute_force(prices):
    prices = np.array([0, *prices], float)
    feasible = (
        sizes
        for count in range(1, 8)
        for sizes in combinations_with_replacement(range(1, 8), count)
        if sum(sizes) <= 7
    )
    solution = solve_knapsack(prices)
    assert sum(solution) <= 7 and prices[list(solution)].sum() == max(
        prices[list(sizes)].sum() for sizes in feasible
    )


def test_lp_is_near_optimal_on_best_fit_decreasing_worst_case():
    # These pieces fill exactly 9,000 sequences of length 100, whereas best-fit decreasing needs 11,000.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    demand = np.bincount(list(histogram), list(histogram.values()), 101)
    assert sum(solve_configuration_lp(demand).values()) <= 9300
    assert sum(pattern.sequences for pattern in plan_patterns(histogram, 100)) <= 9300


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 300), st.integers(1, 5) | st.integers(1, 10**12), max_size=12
    )
)
def test_patterns_cover_all_pieces_within_capacity(histogram):
    planned_counts = Counter()
    for piece_counts, n_sequences in plan_patterns(histogram, 300, classes=32):
        assert (
            n_sequences > 0
            and sum(length * n for length, n in piece_counts.items()) <= 300
        )
        planned_counts.update(
            {length: n * n_sequences for length, n in piece_counts.items()}
        )
    assert planned_counts == histogram


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [
        *((n, make_random_text(n, n % 50)) for n in range(300)),
        *((n, "same length") for n in range(300, 600)),
        *EDGE_CASE_ROWS,
    ]
    packed = pack(
        split_into_pieces(
            documents(spark, rows), queries.default_tokenizer_path(), 128, end_id=1
        ),
        128,
        pieces_per_task=40,
    )
    packed_rows = packed.collect()
    sequence_bytes = dict(sequences(packed).select("sequence_id", "ids").collect())

    unpacked = [
        (*row[:4], sequence_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert sorted(unpacked) == list(expected_pieces(rows, 128))
    assert count_gapless_sequences(packed_rows, 128) <= 1.005 * math.ceil(
        sum(row.length for row in packed_rows) / 128
    )


def test_empty_input_produces_no_pieces_and_invalid_lengths_raise(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            create_small_df(
                spark,
                [(1, 0, 11), (2, 0, None), (3, 0, 10)],
                "doc_id long, piece int, length long",
            ),
            10,
        )


def test_sample_data_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    packed_rows = queries.sequence_packing(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces(rows, 4096)
    ]
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )
