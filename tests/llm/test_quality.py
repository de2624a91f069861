from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    deduplicate_rows,
    make_random_text,
)
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.quality import CoTrainingSettings, score_quality
from tickframe.llm.quality_views import page_metadata
from tickframe.session import create_small_df


def make_input_tables(spark, rows, hosts, labels):
    return (
        documents(spark, rows),
        create_small_df(spark, hosts, "doc_id long, host string"),
        create_small_df(spark, labels, "doc_id long, quality int"),
    )


def test_co_training_teaches_metadata_view_unlabelled_hosts(spark):
    rows = [
        (
            n,
            (
                make_random_text(n, 60)
                if n % 2
                else make_random_text(n, 60).replace(" ", " | ")
            ),
        )
        for n in range(800)
    ]
    hosts = [(n, f"host-{n % 2}-{n < 400}") for n in range(800)]
    input_tables = make_input_tables(
        spark, rows, hosts, [(n, n % 2) for n in range(400)]
    )

    def compute_metadata_score_gap(n_rounds):
        scores = (
            score_quality(*input_tables, CoTrainingSettings(exchanges=n_rounds))
            .where("doc_id >= 400")
            .collect()
        )
        assert all((row.score >= 0.5) == row.doc_id % 2 for row in scores)
        return (
            sum(row.metadata_score * (1 if row.doc_id % 2 else -1) for row in scores)
            / 200
        )

    assert (
        abs(compute_metadata_score_gap(0)) < 0.01
        and compute_metadata_score_gap(2) > 0.7
    )


def test_edge_case_rows_get_one_score_per_id(spark):
    hosts = [(9001, None), (9004, "a"), (9004, "b"), (None, "c")]
    labels = [(9004, 1), (9004, 0), (9005, None), (None, 0), (9001, 0)]
    scores = score_quality(
        *make_input_tables(spark, EDGE_CASE_ROWS, hosts, labels),
        CoTrainingSettings(exchanges=1),
    ).collect()
    assert sorted(row.doc_id for row in scores) == list(
        deduplicate_rows(EDGE_CASE_ROWS)
    ) and all(0 < row.score < 1 for row in scores)


def test_scores_are_neutral_without_labels(spark):
    assert {
        row.score
        for row in score_quality(
            *make_input_tables(spark, EDGE_CASE_ROWS, [], []),
            CoTrainingSettings(exchanges=1),
        ).collect()
    } == {0.5}
    assert score_quality(
        *make_input_tables(spark, [], [], []), CoTrainingSettings(exchanges=1)
    ).isEmpty()


def test_page_metadata_uses_first_page_and_handles_malformed_or_missing_pages(spark):
    docs = create_small_df(
        spark,
        [(n, None, None, None) for n in (1, 2, 3)],
        "doc_id long, source string, lang string, n_chars long",
    )
    pages = [
        (1, 5, "http://late.example/", ""),
        (1, 4, "https://Early.example/a/b?c", "<title>A b</title>"),
        (2, 6, "no address", None),
    ]
    metadata = page_metadata(
        docs,
        create_small_df(
            spark, pages, "doc_id long, page_id long, url string, html string"
        ),
    )
    assert sorted(metadata.select("doc_id", "host", "path_depth").collect()) == [
        (1, "early.example", 2),
        (2, None, None),
        (3, None, None),
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .where("held_out")
    )
    assert (
        held_out.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[0]
        >= 0.96
    )
