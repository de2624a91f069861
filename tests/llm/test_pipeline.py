import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    deduplicate_rows,
    make_random_text,
)
from tickframe.session import materialize, create_small_df

BENCHMARK_ITEM = make_random_text(1, 30)
# The insults and the email address are synthetic test data.
SAMPLE_DOCS = [
    (1, f"{make_random_text(2, 100)} you idiot, you moron, shut up"),
    (2, make_random_text(2, 100)),
    (3, replace_words(make_random_text(2, 100), 50)),
    (4, f"{make_random_text(3, 50)} {BENCHMARK_ITEM}"),
    (5, "write to jo@mail.example.com"),
]


def land(spark, input_dir, rows):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    create_small_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = land(spark, tmp_path, SAMPLE_DOCS + EDGE_CASE_ROWS)
    docs = raw_docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids = {row[0] for row in SAMPLE_DOCS + EDGE_CASE_ROWS}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == raw_docs.columns
        stage_input, docs = docs, materialize(stage(spark, docs, input_dir))
        remaining_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        dropped_ids[name], ids = ids - remaining_ids, remaining_ids

    # Document 2 is kept because its toxic near-duplicate is dropped before deduplication.
    assert dropped_ids == {
        "toxicity": {1},
        "near_duplicates": {3, 9005, None},
        "decontamination": {4},
        "pii": set(),
        "packing": set(),
    }
    assert ids == {2, 5, *deduplicate_rows(EDGE_CASE_ROWS)} - {9005}
    email = stage_input.where("doc_id = 5").first().text.split()[-1]
    assert email.endswith("@mail.example.com") and not email.startswith("jo@")


def test_empty_input_produces_no_pieces(spark, tmp_path):
    packed = corpus_pipeline.run_pipeline(spark, land(spark, tmp_path, []))
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]
