import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    deduplicate_rows,
    make_random_text,
)
from tickframe.llm import language_model, queries
from tickframe.llm.corpus import read_table
from tickframe.llm.log_bilinear import Architecture, LogBilinear

TINY_ARCHITECTURE = Architecture(
    classes=4, class_size=8, dimensions=8, context=2, noise_samples=4
)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()), None]


def assert_counts_are_exact(scored_rows, texts, train_texts):
    train_counts = Counter(token for text in train_texts for token in tokens(text))
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        token_counts = [train_counts[token] for token in tokens(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10(
                np.add(token_counts, 1) / (train_counts.total() + len(train_counts) + 1)
            ).sum(),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


def test_network_learns_word_order_and_stays_normalised():
    rng = np.random.default_rng(0)
    network = LogBilinear(TINY_ARCHITECTURE, np.full(32, 1 / 32))
    cyclic_ids = np.arange(400_000) % 32
    network.learn(
        cyclic_ids,
        np.arange(0, 400_001, 100),
        np.ones(len(network.parameters), np.float32),
        rng,
    )

    trigrams = np.column_stack([np.full(32, 3), np.full(32, 4), np.arange(32)]).ravel()
    next_token_probs = (
        10 ** network.log10_probabilities(trigrams, np.arange(0, 97, 3))[2::3]
    )
    assert (
        next_token_probs.sum() == pytest.approx(1, abs=1e-5)
        and next_token_probs[5] > 0.7
    )


def test_word_probabilities_sum_to_one(spark):
    train_texts = [make_random_text(n, 50, vocabulary=90) for n in range(20)]
    model = language_model.train(
        documents(spark, list(enumerate(train_texts))),
        TINY_ARCHITECTURE,
        epochs=0,
        broadcast_words=50,
    )
    oov_by_bucket = {
        zlib.crc32(word[:2].encode()) % 2: word
        for word in ("aax", "abx", "acx", "adx", "aex")
    }
    words = [
        "",
        *{word for text in train_texts for word in text.split()},
        *oov_by_bucket.values(),
    ]

    scores = dict(
        language_model.score(documents(spark, list(enumerate(words))), model)
        .select("doc_id", "score")
        .collect()
    )

    # An untrained network ignores context, so EOS has the same probability after any word as in the empty text.
    eos_score = scores.pop(0)
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in scores.values()
    ) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    "training",
    [[], [*(make_random_text(n, 80) for n in range(30)), "", "ONE é " + "long" * 50]],
)
def test_scores_edge_case_rows_and_non_broadcast_words(spark, training):
    rows = [*EDGE_CASE_ROWS, (1, "long" * 50), (2, make_random_text(3, 80))]
    model = language_model.train(
        documents(spark, list(enumerate(training))),
        TINY_ARCHITECTURE,
        averagings=1,
        broadcast_words=40,
    )
    assert_counts_are_exact(
        language_model.score(documents(spark, rows), model).collect(),
        deduplicate_rows(rows),
        training,
    )
    assert language_model.score(documents(spark, []), model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }

    scored_rows = queries.language_model_scores(spark, sample_dir).collect()

    assert_counts_are_exact(scored_rows, texts, train_texts.values())
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(text)) for text in train_texts.values())
    }
    held_out = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out} == texts.keys() - train_texts.keys()
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
