import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_random_text
from tickframe.llm import queries
from tickframe.llm.corpus import read_table
from tickframe.llm.folding import fold_text
from tickframe.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    toxicity,
)
from tickframe.session import create_small_df


def score_texts(spark, texts, lexicon=ENGLISH_LEXICON):
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", toxicity("text", lexicon)
    )
    return [score for _, score in sorted(scored_df.collect())]


# The insults and their obfuscated spellings in this module are synthetic test data.
@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1d10t!", " you idiot "),
        ("МОRОN ｍｏｒｏｎ mo\u200bron", " moron moron moron "),
        ("@$$hole, id!ot$$$", " asshole idiot "),
        ("455 items in 2010", " 455 items in 2010 "),
        ("Chón_chon", " chón chon "),
        ("", " "),
    ],
)
def test_folding(text, folded):
    assert fold_text(text) == folded


def test_score_accounts_for_obfuscation_exceptions_and_length(spark):
    (
        plain_score,
        obfuscated_score,
        exception_score,
        substring_score,
        single_hit_score,
        many_hits_score,
    ) = score_texts(
        spark,
        [
            "shut up, you idiotic moron",
            "5hut  up,\nyou 1d1otic mоrоn",
            "an idiot-proof recipe for jerk chicken, by dumb luck",
            "an oxymoron about a jerkin and a dumbbell",
            f"{make_random_text(1, 2000)} idiot",
            f"{make_random_text(1, 2000)} {'idiot moron ' * 5}",
        ],
    )
    density = (0.5 + 0.8 + 0.8) / 105**0.5
    assert (
        plain_score
        == obfuscated_score
        == pytest.approx(density / (density + ENGLISH_LEXICON.cut))
    )
    assert (
        exception_score
        == substring_score
        == 0
        < single_hit_score
        < 0.5
        < many_hits_score
    )


def test_stems_and_exceptions_are_learned(spark):
    toxic_texts = [
        f"{make_random_text(n, 60)} grok{'aeiou'[n % 5]}x{n} {make_random_text(n + 900, 20)} grok{'aeiou'[n % 4]}y"
        for n in range(60)
    ]
    clean_texts = [
        f"{make_random_text(n, 80)} {'grokking' * (n < 103)}" for n in range(100, 500)
    ]
    label_rows = [
        *((n, int(n < 60)) for n in range(460)),
        (0, 1),
        (None, 1),
        (9001, None),
        (9003, 0),
    ]
    docs_df = documents(spark, [*enumerate(toxic_texts + clean_texts), *EDGE_CASE_ROWS])

    lexicon = learn_lexicon(
        docs_df, create_small_df(spark, label_rows, "doc_id long, toxic int")
    )

    assert "grok*" in lexicon.weights and "grokking" in lexicon.exceptions
    held_out_scores = score_texts(
        spark,
        [
            f"{make_random_text(700, 80)} gr0kzz grokqq",
            f"{make_random_text(701, 80)} grokking grokking",
        ],
        lexicon,
    )
    assert held_out_scores[0] >= 0.5 > held_out_scores[1]


def test_clean_words_sharing_a_prefix_with_toxic_words_are_not_flagged(spark):
    toxic_texts = [
        f"{make_random_text(n, 60)} trash, disgusting clown" for n in range(30)
    ]
    docs_df = documents(
        spark,
        list(
            enumerate(toxic_texts + [make_random_text(n, 60) for n in range(30, 200)])
        ),
    )
    labels_df = create_small_df(
        spark, [(n, int(n < 30)) for n in range(200)], "doc_id long, toxic int"
    )

    lexicon = learn_lexicon(docs_df, labels_df, start=Lexicon({}))

    assert set(lexicon.weights) == {"trash", "disgusting", "clown"}
    clean_score, toxic_score = score_texts(
        spark,
        ["the train travels a distance close to a mile", "what a disgusting cl0wn"],
        lexicon,
    )
    assert clean_score == 0 and toxic_score >= 0.5


def test_edge_case_rows_are_not_dropped_as_toxic(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert (
        drop_toxic(docs_df).count() == len(EDGE_CASE_ROWS)
        and drop_toxic(docs_df).columns == docs_df.columns
    )
    assert score_texts(spark, [None, "", "moron"], Lexicon({})) == [0, 0, 0]


def test_empty_input_leaves_lexicon_unchanged(spark):
    docs_df = documents(spark, [])
    assert (
        learn_lexicon(docs_df, create_small_df(spark, [], "doc_id long, toxic int"))
        == ENGLISH_LEXICON
    )
    assert drop_toxic(docs_df).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labeled_scores_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labeled_scores_df.where("held_out").collect()
    assert any(row.toxic for row in rows) and sum(
        row.predicted == row.toxic for row in rows
    ) >= 0.97 * len(rows)
