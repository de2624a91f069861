import random
import re
from itertools import combinations

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    deduplicate_rows,
    make_random_text,
)
from tickframe.llm import queries
from tickframe.llm.components import connected_components
from tickframe.llm.corpus import read_table
from tickframe.llm.minhash import MinHashSettings, drop_near_duplicates, near_duplicates
from tickframe.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tickframe.llm.tiles import assign_tiles, pairs_to_compare
from tickframe.session import create_small_df


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in deduplicate_rows(rows).items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_pct * (len(left) + len(right) - n_shared):
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_variants_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(0)
    variant_base = make_random_text(1, 150)
    chain_base = make_random_text(2, 200)
    boilerplate = make_random_text(3, 80)
    # The variants are near the threshold and their base text is excluded, so no single hub connects them.
    variants = [
        replace_words(
            variant_base, *rng.sample(range(150), rng.choice([1, 2, 3])), mark=f"v{n}"
        )
        for n in range(120)
    ]
    chain = [replace_words(chain_base, *range(0, 12 * n, 6)) for n in range(16)]
    mostly_boilerplate = [
        f"{boilerplate} {make_random_text(100 + n, n % 25 + 1)}" for n in range(60)
    ]
    # Sharing 17 of 20 shingles is exactly at the threshold; 17 of 21 is below it.
    boundary_cases = [
        make_random_text(4, 21),
        make_random_text(4, 24),
        make_random_text(5, 21),
        make_random_text(5, 25),
    ]
    texts = [
        *variants,
        *chain,
        *mostly_boilerplate,
        *boundary_cases,
        *[make_random_text(6, 40)] * 100,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    actual = near_duplicates(
        documents(spark, rows), MinHashSettings(percent=85, chunk_size=16)
    )

    assert sorted(map(tuple, actual.collect())) == brute_force_duplicate_groups(
        rows, 85
    )


def test_sample_data_groups_match_brute_force_and_reference_sql(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    actual = sorted(map(tuple, queries.minhash_dedup(spark, sample_dir).collect()))
    assert actual == brute_force_duplicate_groups(docs.collect(), 85)
    with duckdb.connect() as conn:
        assert actual == sorted(
            conn.register("documents", docs.toArrow())
            .sql(NEAR_DUPLICATE_GROUPS)
            .fetchall()
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        doc_id for doc_id in deduplicate_rows(EDGE_CASE_ROWS) if doc_id != 9005
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("percent", "matches"), [(85, 63), (100, 96)])
def test_min_matches_is_derived_from_similarity_threshold(percent, matches):
    assert MinHashSettings(percent).min_matches == matches


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(1).sample(range(10, 210), 200)
    edges = create_small_df(
        spark,
        [*zip(path, path[1:], strict=False), (3, 3), (2, 1), (1, 2)],
        "a long, b long",
    )
    assert sorted(map(tuple, connected_components(edges).collect())) == [
        (2, 1),
        *((n, 10) for n in range(11, 210)),
    ]


def test_tiles_are_bounded_and_cover_each_cross_side_pair_once(spark):
    sides = {member: 0 if member < 300 else member // 2 for member in range(340)}
    members = create_small_df(
        spark, [(7, *pair) for pair in sides.items()], "group long, id long, side long"
    )
    tiles = assign_tiles(members, "id", lit(1), chunk_load=20).toArrow()

    pairs = []
    for tile_id in tiles["tile"].unique():
        (tile,) = (
            tiles.filter(tiles["tile"].to_numpy() == tile_id.as_py())
            .combine_chunks()
            .to_batches()
        )
        assert len(tile) < 70
        ids = tile["id"].to_pylist()
        pairs += [
            tuple(sorted((ids[a], ids[b])))
            for a, b in zip(*pairs_to_compare(tile).nonzero(), strict=True)
        ]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(sides, 2) if sides[a] != sides[b]
    ]
