"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses metadata. In each round, both score all unlabelled documents and
pass their most confident predictions to each other as pseudo-labels. A held-out labelled set is used to calibrate
each view and then to weight the two. The texts are read once, and only the feature views are materialized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, pmod, struct, xxhash64

from tickframe.llm.corpus import sample_labels, deduplicate_texts
from tickframe.llm.logistic import fit_calibration, fit_indicators
from tickframe.llm.quality_views import NUM_FEATURES, metadata_view, text_view
from tickframe.session import materialize

_VIEWS = ("text", "metadata")


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. At most ``max_labelled`` labelled rows are used. Each round raises a view's
    pseudo-label quota by ``growth`` times the training set size. A pseudo-label needs a calibrated probability of
    at least ``confidence`` and has sample weight ``pseudo_weight``, against 1 for a labelled row.
    """

    exchanges: int = 3
    growth: float = 0.25
    confidence: float = 0.9
    pseudo_weight: float = 0.3
    max_labelled: int = 50_000


@dataclass(frozen=True)
class _Classifier:
    view: str
    weights: np.ndarray
    intercept: float = 0.0
    slope: float = 1.0

    def logits(self, table: pa.Table) -> np.ndarray:
        return self.intercept + self.slope * self.weights[
            _to_matrix(table[self.view])
        ].sum(axis=1)

    def column(self) -> Column:
        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(self.logits(pa.table({self.view: features})))

        return arrow_udf(score_batch, "double")(self.view)


def score_quality(
    docs: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, the combined ``score``, ``text_score`` and ``metadata_score``.

    Each score is the probability that the document's ``quality`` label is 1. ``metadata`` contains ``doc_id`` and
    categorical columns, e.g. from ``quality_views.page_metadata``; documents missing from it get null categories.
    Null text is treated as empty, null ids are dropped and ids are deduplicated. Without labels, all scores are 0.5.
    """
    category_cols = metadata.drop("doc_id").columns
    doc_metadata = metadata.groupBy("doc_id").agg(
        F.max(struct(*category_cols)).alias("facts")
    )
    joined = (
        deduplicate_texts(docs)
        .select("doc_id", text_view("text").alias("text"))
        .join(doc_metadata, "doc_id", "left")
    )
    features = joined.select(
        "doc_id", "text", metadata_view(col("facts"), category_cols).alias("metadata")
    )
    views = materialize(
        features.join(
            sample_labels(labels, "quality", settings.max_labelled), "doc_id", "left"
        )
    )

    labelled = views.where(col("label").isNotNull())
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    training, calibration = (
        labelled.where(split).toArrow().sort_by("doc_id")
        for split in (~is_held_out, is_held_out)
    )

    classifiers = [
        _fit(view, training, training[:0], calibration, settings) for view in _VIEWS
    ]
    for round_num in range(1, settings.exchanges + 1):
        quotas = np.ceil(
            round_num
            * settings.growth
            * np.bincount(_extract_labels(training), minlength=2)
        ).astype(int)
        pseudo_labels = [
            _select_pseudo_labels(
                views.where(col("label").isNull()), clf, quotas, settings
            )
            for clf in classifiers
        ]
        classifiers = [
            _fit(view, training, table, calibration, settings)
            for view, table in zip(_VIEWS, pseudo_labels[::-1], strict=True)
        ]

    return _combine_scores(views, classifiers, calibration)


def _combine_scores(
    views: DataFrame, classifiers: list[_Classifier], calibration: pa.Table
) -> DataFrame:
    calibration_logits = np.column_stack(
        [clf.logits(calibration) for clf in classifiers]
    )
    intercept, *slopes = fit_calibration(
        calibration_logits, _extract_labels(calibration)
    ).tolist()
    combined = intercept + sum(
        slope * col(view) for slope, view in zip(slopes, _VIEWS, strict=True)
    )
    logits = {"score": combined} | {f"{view}_score": col(view) for view in _VIEWS}
    scored = views.select(
        "doc_id", *(clf.column().alias(clf.view) for clf in classifiers)
    )
    return scored.select(
        "doc_id",
        *((1 / (1 + exp(-logit))).alias(name) for name, logit in logits.items()),
    )


def _fit(
    view: str,
    training: pa.Table,
    pseudo_labels: pa.Table,
    calibration: pa.Table,
    settings: CoTrainingSettings,
) -> _Classifier:
    samples = pa.concat_tables([training, pseudo_labels], promote_options="default")
    sample_weights = np.repeat(
        [1, settings.pseudo_weight], [len(training), len(pseudo_labels)]
    )
    weights = fit_indicators(
        _to_matrix(samples[view]),
        _extract_labels(samples),
        sample_weights,
        NUM_FEATURES,
    )
    raw_logits = _Classifier(view, weights).logits(calibration)
    return _Classifier(
        view,
        weights,
        *fit_calibration(raw_logits[:, None], _extract_labels(calibration)),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    clf: _Classifier,
    quotas: np.ndarray,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Pseudo-label the most confident rows of each class, up to quotas that follow the training class distribution."""
    scored = unlabelled.withColumn("logit", clf.column())
    min_margin = math.log(settings.confidence / (1 - settings.confidence))

    def select_for_class(label: bool) -> DataFrame:
        margin = col("logit") if label else -col("logit")
        top_k = (
            scored.where(margin >= min_margin)
            .orderBy(margin.desc(), xxhash64("doc_id"))
            .limit(int(quotas[int(label)]))
        )
        return top_k.withColumn("label", lit(label)).drop("logit")

    return (
        select_for_class(False)
        .union(select_for_class(True))
        .toArrow()
        .sort_by("doc_id")
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(lists), -1 if len(lists) else 0)
    )


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(np.int64)
