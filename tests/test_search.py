import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pytest import approx

from tests import odd_rows
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tickframe.operators import cells, genres, index, search
from tickframe.operators.encoding import Encoder, create_hashing_encoder
from tickframe.plans import search as jobs
from tickframe.plans import search_sql, search_steps, search_steps_sql
from tickframe.session import create_small_df
from tickframe.tables import VECTOR_STORE


def l2_normalize(matrix):
    matrix = np.asarray(matrix, dtype=float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def read_stored_vectors(input_dir):
    rows = run_sql(
        input_dir,
        f"WITH {search_sql.VECTOR_STORE_CTES} SELECT doc_id, unit_vector FROM store",
    ).to_pylist()
    return {row["doc_id"]: row["unit_vector"] for row in rows}


def read_query_vectors(input_dir):
    rows = run_sql(
        input_dir, f"WITH {search_sql.VECTOR_STORE_CTES} FROM queries"
    ).to_pylist()
    return {row["query_id"]: row["embedding"] for row in rows}


def make_clustered_vectors(count, clusters=30, spread=0.3, dimension=24):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(clusters, dimension))
    points = centroids[np.arange(count) % clusters] + rng.normal(
        0, spread, (count, dimension)
    )
    return {
        f"d{i:05d}": point.tolist() for i, point in enumerate(points.astype(np.float32))
    }


def with_scaled_copies(vectors, count):
    """Return the vectors plus ``count`` copies of the first, scaled to various magnitudes."""
    base_vector = np.array(vectors["d00000"], np.float32)
    return vectors | {
        f"copy{i}": (base_vector * (1 + i // 2 / 7)).tolist() for i in range(count)
    }


def make_embeddings_df(spark, vectors, id_column="doc_id"):
    return create_small_df(
        spark, vectors.items(), f"{id_column} string, embedding array<float>"
    ).repartition(3)


def recall(hits, queries, documents, own_excluded=False):
    """Validate hit completeness, ranking and scores, then return recall@5 against exact cosine search."""
    hits_by_query = defaultdict(list)
    for query_id, rank, doc_id, score in sorted(hits.collect()):
        hits_by_query[query_id].append((rank, doc_id, score))
    similarity_matrix = (
        l2_normalize(list(queries.values())) @ l2_normalize(list(documents.values())).T
    )
    in_top_k = []
    for query_id, similarities in zip(queries, similarity_matrix, strict=True):
        scores = dict(zip(documents, similarities, strict=True))
        if own_excluded:
            del scores[query_id]
        top_scores, query_hits = sorted(scores.values())[-5:], hits_by_query.pop(
            query_id
        )
        assert [rank for rank, _, _ in query_hits] == list(
            range(1, len(top_scores) + 1)
        )
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[2], hit[1]))
        assert len({doc_id for _, doc_id, _ in query_hits}) == len(query_hits)
        assert all(
            abs(score - scores[doc_id]) <= 5.01e-7 for _, doc_id, score in query_hits
        )
        in_top_k += [score >= top_scores[0] - 1e-6 for _, _, score in query_hits]
    assert not hits_by_query
    return np.mean(in_top_k)


def test_ties_are_broken_by_lowest_doc_id(spark):
    documents = make_embeddings_df(
        spark, {"d": [6.0, 8.0], "c": [0.0, 1.0], "b": [3.0, 4.0], "a": [1.0, 0.0]}
    )
    hits = search.find_top_matches(
        documents, make_embeddings_df(spark, {"q": [2.0, 0.0]}, "query_id"), count=2
    )
    assert sorted(hits.select("hit_rank", "doc_id", "score").collect()) == [
        (1, "a", 1.0),
        (2, "b", 0.6),
    ]


def test_search_above_broadcast_limit_matches_broadcast_search(spark):
    documents = make_embeddings_df(spark, make_clustered_vectors(150))
    queries = make_embeddings_df(
        spark, make_clustered_vectors(60, spread=1), "query_id"
    )
    assert_same_rows(
        search.find_top_matches(documents, queries, max_broadcast=5),
        search.find_top_matches(documents, queries),
    )
    non_broadcast_hits = search.find_matches_above_threshold(
        documents, queries, 0.5, max_broadcast=5
    )
    assert_same_rows(
        non_broadcast_hits, search.find_matches_above_threshold(documents, queries, 0.5)
    )


def test_upsert_writes_only_newer_vectors_and_matches_full_rebuild(
    spark, inputs, warehouse
):
    stale_row, updated_row, *other_rows = odd_rows.TABLES["movie_vectors"]
    input_dir = inputs.land(movie_vectors=[stale_row, *other_rows])
    jobs.vector_store_build(spark, input_dir, warehouse.root)
    inputs.land(movie_vectors=[updated_row])
    assert [
        row.vector_id
        for row in jobs.vector_upsert(spark, input_dir, warehouse.root).collect()
    ] == [updated_row[0]]
    assert_matches_sql(
        warehouse.read("vector_store"), input_dir, search_sql.VECTOR_STORE
    )


def test_small_upsert_preserves_base_files_and_empty_upsert_skips_publish(
    spark, inputs, warehouse
):
    vectors = [
        (vector_id, *pair)
        for vector_id, pair in enumerate(
            make_clustered_vectors(300, dimension=384).items()
        )
    ]
    input_dir = inputs.land(movie_vectors=vectors)
    jobs.vector_upsert(spark, input_dir, warehouse.root)
    initial_store = warehouse.open(VECTOR_STORE)
    assert jobs.vector_upsert(spark, input_dir, warehouse.root).isEmpty()
    assert warehouse.open(VECTOR_STORE).version == initial_store.version

    inputs.land(movie_vectors=[(1000, "d00000", vectors[1][2])])
    jobs.vector_upsert(spark, input_dir, warehouse.root)
    updated_store = warehouse.open(VECTOR_STORE)
    assert (
        updated_store.folders == initial_store.folders
        and updated_store.patched_rows().count() == 1
    )
    assert_matches_sql(
        warehouse.read("vector_store"), input_dir, search_sql.VECTOR_STORE
    )


def test_approximate_search_with_persisted_index(spark, either_dir, warehouse):
    hits = jobs.approx_vector_search(spark, either_dir, warehouse.root)
    assert (
        recall(hits, read_query_vectors(either_dir), read_stored_vectors(either_dir))
        >= 0.9
    )
    reloaded_hits = index.search_index(
        jobs.load_index(warehouse), jobs.read_saved_queries(spark, either_dir)
    )
    assert_same_rows(reloaded_hits.select(*hits.columns), hits)


def test_similar_movies(spark, either_dir):
    vectors = read_stored_vectors(either_dir)
    assert (
        recall(
            jobs.similar_movies(spark, either_dir), vectors, vectors, own_excluded=True
        )
        >= 0.85
    )


def test_multilevel_index_handles_many_duplicate_vectors(spark):
    vectors = with_scaled_copies(make_clustered_vectors(1200), 600)
    ann_index = index.build_index(
        make_embeddings_df(spark, vectors), max_leaf_size=20, fan_out=10
    )
    assert ann_index.depth == 2 and ann_index.beam < 15
    assert sorted(
        row.doc_id for row in ann_index.members.dropna(subset="cell").collect()
    ) == sorted(vectors)
    assert (
        max(
            row["count"] for row in ann_index.searched.groupBy("cell").count().collect()
        )
        < 150
    )
    hits = index.search_index(
        ann_index, make_embeddings_df(spark, vectors, "query_id")
    ).select(*jobs.HIT_COLUMNS)
    assert recall(hits, vectors, vectors) >= 0.9


def test_beam_widens_to_meet_target_recall_on_unclustered_vectors(spark):
    vectors = make_clustered_vectors(2000, spread=100, dimension=200)
    ann_index = index.build_index(make_embeddings_df(spark, vectors), max_leaf_size=8)
    assert 64 < ann_index.beam < ann_index.leaves and ann_index.recall >= 0.98
    hits = index.search_index(
        ann_index, make_embeddings_df(spark, vectors, "query_id")
    ).select(*jobs.HIT_COLUMNS)
    assert recall(hits, vectors, vectors) >= 0.97


def test_beam_width_of_one_returns_five_hits(spark):
    vectors = make_clustered_vectors(200, clusters=40)
    ann_index = replace(
        index.build_index(make_embeddings_df(spark, vectors), max_leaf_size=2), beam=1
    )
    hits = index.search_index(
        ann_index, make_embeddings_df(spark, vectors, "query_id")
    ).select(*jobs.HIT_COLUMNS)
    assert ann_index.centres.count() > 1 and recall(hits, vectors, vectors) > 0.7


def assert_stable_cells(assignments, vectors):
    rows = assignments.collect()
    assert sorted(row.doc_id for row in rows) == sorted(vectors)
    points = l2_normalize([vectors[row.doc_id] for row in rows])
    labels = np.array([row.cell_no for row in rows])
    sizes = np.bincount(labels)
    similarities = (
        points
        @ l2_normalize(
            [points[labels == label].mean(axis=0) for label in range(len(sizes))]
        ).T
    )
    assert [row.cell_size for row in rows] == sizes[labels].tolist()
    assert [row.centre_score for row in rows] == approx(
        similarities[np.arange(len(rows)), labels], abs=1e-10
    )
    assert np.mean(similarities.argmax(axis=1) == labels) >= 0.98
    assert len(sizes) <= 16
    assert len(rows) < 300 or (len(sizes) >= 12 and sizes.max() <= 0.4 * len(rows))


def test_clusters_are_stable_persisted_and_deterministic(spark, either_dir, warehouse):
    assignments = jobs.vector_index_cells(spark, either_dir, warehouse.root)
    assert_stable_cells(assignments, read_stored_vectors(either_dir))
    assert (
        sum(row.cell_size for row in warehouse.read("cell_centres").collect())
        == assignments.count()
    )
    assert sorted(jobs.vector_index_cells(spark, either_dir).collect()) == sorted(
        assignments.collect()
    )


def test_clustering_converges_beyond_seed_sample_and_groups_duplicates(spark):
    vectors = with_scaled_copies(make_clustered_vectors(8000, spread=1), 4000)
    _, assignments = cells.cluster_vectors(make_embeddings_df(spark, vectors))
    assert_stable_cells(assignments, vectors)
    assert (
        assignments.where("doc_id LIKE 'copy%'").select("cell_no").distinct().count()
        == 1
    )


def test_genre_prediction_meets_accuracy_threshold(spark, sample_dir):
    rows = jobs.genre_from_vectors(spark, sample_dir).collect()
    labels = run_sql(
        sample_dir,
        f"WITH {search_sql.CATALOG} SELECT doc_id, genre_names[1] AS genre FROM last_rows",
    )
    genre_by_doc = {row["doc_id"]: row["genre"] for row in labels.to_pylist()}
    assert sorted(row[:2] for row in rows) == sorted(
        (doc, genre_by_doc.get(doc)) for doc in read_stored_vectors(sample_dir)
    )
    assert {row.predicted_genre for row in rows} <= {
        row.known_genre for row in rows
    } - {None}
    assert (
        np.mean(
            [row.predicted_genre == row.known_genre for row in rows if row.known_genre]
        )
        >= 0.85
    )


def test_single_known_genre_is_predicted_for_all_documents(spark, odd_dir):
    rows = jobs.genre_from_vectors(spark, odd_dir).collect()
    assert sorted(rows) == [
        (doc, {"movie-7": "War"}.get(doc), "War")
        for doc in sorted(read_stored_vectors(odd_dir))
    ]


@pytest.mark.parametrize("max_broadcast", [1, 100])
def test_genre_prediction_avoids_label_leakage(spark, max_broadcast):
    rows = [
        ("a", "East", [1.0, 0.1]),
        ("b", "East", [1.0, 0.0]),
        ("c", "North", [0.0, 1.0]),
        ("d", "North", [0.1, 1.0]),
        ("e", "Mistake", [0.5, 1.0]),
        ("f", None, [1.0, -0.1]),
    ]
    documents = create_small_df(
        spark, rows, "doc_id string, known_genre string, embedding array<float>"
    )
    predictions = [
        row.predicted_genre
        for row in sorted(genres.predict_genres(documents, max_broadcast).collect())
    ]
    assert predictions == ["East", "East", "North", "North", "North", "East"]


def extract_long_words(text):
    return set(re.findall(r"[^\W\d_]{4,}", text.lower()))


def read_query_texts(input_dir):
    return {
        row["query_id"]: row["query_text"]
        for row in run_sql(input_dir, "FROM search_queries").to_pylist()
    }


def test_default_encoder_does_not_truncate_and_is_case_and_batch_invariant():
    encode = create_hashing_encoder().load()
    long_text = "filler " * 20_000
    vectors = encode(
        [
            "Straße am Meer",
            " STRASSE AM MEER\t",
            "?!",
            "",
            long_text,
            long_text + "ending",
        ]
    )
    assert (vectors[0] == vectors[1]).all() and (
        vectors[0] == encode(["straße am meer"])[0]
    ).all()
    assert vectors.any(axis=1).all() and (vectors[4] != vectors[5]).any()


def test_query_embeddings_retrieve_overviews_with_shared_words(spark, sample_dir):
    rows = jobs.embed_text(spark, sample_dir).collect()
    assert np.linalg.norm([row.embedding for row in rows], axis=1) == approx(
        1, abs=1e-6
    )
    documents = [row for row in rows if row.text_kind == "document"]
    overviews = run_sql(
        sample_dir, r"FROM movie_catalog WHERE regexp_matches(overview, '[\pL\pN]')"
    ).to_pylist()
    overview_by_id = {row["row_no"]: row["overview"] for row in overviews}
    query_texts = read_query_texts(sample_dir)
    assert sorted(row.text_id for row in documents) == sorted(overview_by_id)
    matrix = np.array([row.embedding for row in documents])
    top_hits = {
        row.text_id: documents[np.argmax(matrix @ row.embedding)]
        for row in rows
        if row.text_kind == "query"
    }
    shared_words = [
        extract_long_words(query_texts[query_id])
        & extract_long_words(overview_by_id[hit.text_id])
        for query_id, hit in top_hits.items()
    ]
    assert (
        matrix.shape[1] == 384
        and np.mean([bool(words) for words in shared_words]) >= 0.9
    )


def test_only_texts_containing_words_are_embedded(spark, odd_dir):
    vectors = {
        row[:2]: row.embedding for row in jobs.embed_text(spark, odd_dir).collect()
    }
    assert sorted(vectors) == [
        *(("document", row_no) for row_no in (1, 2, 6, 7)),
        ("query", 1),
        ("query", 2),
    ]
    assert (
        vectors["query", 1]
        == vectors["query", 2]
        != vectors["document", 6]
        == vectors["document", 7]
    )


def test_semantic_hits_share_words_with_query(spark, sample_dir):
    doc_texts = {
        row.doc_id: row.doc_text
        for row in search_steps.build_search_documents(spark, sample_dir).collect()
    }
    query_texts = read_query_texts(sample_dir)
    hits = jobs.job_semantic_search(spark, sample_dir).collect()
    assert (
        np.mean(
            [
                bool(
                    extract_long_words(query_texts[hit.query_id])
                    & extract_long_words(doc_texts[hit.doc_id])
                )
                for hit in hits
            ]
        )
        >= 0.9
    )


def test_embed_text_supports_custom_encoder(spark, odd_dir):
    def load_model():
        return lambda texts: [[3.0, 4.0]] * len(texts)

    assert jobs.embed_text(
        spark, odd_dir, Encoder(2, load_model)
    ).first().embedding == approx([0.6, 0.8])
    with pytest.raises(PySparkException, match="vectors of 3 values"):
        jobs.embed_text(spark, odd_dir, Encoder(3, load_model)).collect()


def test_semantic_search_matches_brute_force_and_stores_one_vector_per_document(
    spark, either_dir, warehouse
):
    jobs.job_semantic_search(spark, either_dir, warehouse.root)
    hits = jobs.job_semantic_search(spark, either_dir, warehouse.root)
    documents = {
        row["doc_id"]: row
        for row in run_sql(either_dir, search_steps_sql.LATEST_DOCUMENTS).to_pylist()
    }
    assert warehouse.read("text_collection").count() == len(documents)
    assert all(hit.title == documents[hit.doc_id]["title"] for hit in hits.collect())

    def encode(text):
        return l2_normalize(create_hashing_encoder().load()([text])[0]).astype(
            np.float32
        )

    queries = {
        key: encode(text)
        for key, text in read_query_texts(either_dir).items()
        if text and text.strip()
    }
    assert (
        recall(
            hits.drop("title"),
            queries,
            {key: encode(row["doc_text"]) for key, row in documents.items()},
        )
        == 1
    )
