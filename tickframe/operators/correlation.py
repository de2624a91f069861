"""Find symbols with correlated returns, using locality-sensitive hashing (LSH) to avoid scoring all pairs.

Each series is hashed to the sign bits of random projections (Charikar, 2002). Series that match on a whole band
of bits share a bucket. Within a bucket, a longer sketch selects candidate pairs, and only those are scored
exactly. Band width grows with the number of symbols to keep bucket sizes roughly constant.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    size,
    sqrt,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from tickframe.functions.once import with_pushdown_barrier
from tickframe.operators.blocks import (
    to_list_array,
    map_blocks,
    compare_by_key,
    iter_dot_products,
)
from tickframe.operators.indicators import with_price_changes
from tickframe.session import materialize

_BUCKET_SIZE = 256
_MIN_BAND_BITS = 4
_SKETCH_BITS = 512
_SERIES_PER_BATCH = 512


def find_correlated_pairs(
    bars: DataFrame,
    min_similarity: float = 0.9,
    min_returns: int = 60,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return symbol pairs whose daily returns have a cosine similarity of at least ``min_similarity``.

    Every returned ``similarity`` is exact. The false negative rate is about ``miss_rate`` for pairs at the
    threshold and lower for more similar pairs. Missing daily returns are treated as 0.
    """
    series = materialize(_build_return_series(bars, min_returns))
    expected_agreement = 1 - math.acos(min(min_similarity, 0.999)) / math.pi
    band_bits = max(
        _MIN_BAND_BITS, math.ceil(math.log2(max(series.count(), 1) / _BUCKET_SIZE))
    )
    bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(expected_agreement**band_bits))
    )
    # Allow four standard deviations below the expected agreement; about 1 in 30,000 qualifying pairs falls short.
    min_agreement = expected_agreement - 4 * math.sqrt(
        expected_agreement * (1 - expected_agreement) / _SKETCH_BITS
    )

    signatures = map_blocks(
        series,
        partial(_compute_signatures, bands=bands, band_bits=band_bits),
        StructType.fromDDL("symbol string, sketch binary, buckets array<bigint>"),
    )
    bucketed_df = materialize(signatures).select(
        "symbol", "sketch", posexplode("buckets").alias("band", "bucket")
    )
    candidates = compare_by_key(
        bucketed_df,
        bucketed_df,
        ["band", "bucket"],
        partial(_match_sketches, min_agreement=min_agreement),
        StructType.fromDDL("symbol_a string, symbol_b string"),
    )
    return _score_pairs(candidates.distinct(), series).where(
        col("similarity") >= min_similarity
    )


def _build_return_series(bars: DataFrame, min_returns: int) -> DataFrame:
    """Collect each symbol's ``days``, ``returns`` and L2 ``norm``. Array sizes are bounded by the number of dates."""
    daily_return = col("pct_change")
    return (
        with_price_changes(bars)
        .where(daily_return.isNotNull())
        .groupBy("symbol")
        .agg(
            collect_list(
                struct(unix_date("bar_date").alias("day"), daily_return)
            ).alias("points"),
            sqrt(F.sum(daily_return * daily_return)).alias("norm"),
        )
        .where((size("points") >= min_returns) & (col("norm") > 0))
        .select(
            "symbol",
            col("points.day").alias("days"),
            col("points.pct_change").alias("returns"),
            "norm",
        )
    )


def _compute_signatures(series: pa.Table, bands: int, band_bits: int) -> dict:
    days = np.unique(pc.list_flatten(series["days"]).to_numpy())
    # Seed by date so every task generates the same projections without sharing a list of dates.
    bit_count = _SKETCH_BITS + bands * band_bits
    hyperplanes = np.stack(
        [
            np.random.default_rng(day).standard_normal(bit_count)
            for day in days.view(np.uint32)
        ]
    )
    sign_bits = []
    for batch in series.to_batches(_SERIES_PER_BATCH):
        dense_returns = np.zeros((len(batch), len(days)))
        row_indices = np.repeat(np.arange(len(batch)), batch["days"].value_lengths())
        dense_returns[row_indices, np.searchsorted(days, batch["days"].flatten())] = (
            batch["returns"].flatten()
        )
        sign_bits.append(dense_returns @ hyperplanes > 0)
    sketches, bucket_bits = np.split(np.concatenate(sign_bits), [_SKETCH_BITS], axis=1)
    return {
        "symbol": series["symbol"],
        "sketch": [bits.tobytes() for bits in np.packbits(sketches, axis=1)],
        "buckets": to_list_array(
            bucket_bits.reshape(len(series), bands, band_bits)
            @ (1 << np.arange(band_bits))
        ),
    }


def _match_sketches(lefts: pa.Table, rights: pa.Table, min_agreement: float) -> dict:
    def unpack_signs(block: pa.Table) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8)
        )
        return bits.reshape(len(block), _SKETCH_BITS).astype(np.float32) * 2 - 1

    min_dot_product = (2 * min_agreement - 1) * _SKETCH_BITS
    matches = [
        np.argwhere(dots >= min_dot_product) + (start, 0)
        for start, dots in iter_dot_products(unpack_signs(lefts), unpack_signs(rights))
    ]
    left_indices, right_indices = np.concatenate(matches).T
    symbol_a = lefts["symbol"].take(left_indices)
    symbol_b = rights["symbol"].take(right_indices)
    is_ordered = pc.less(symbol_a, symbol_b)
    return {
        "symbol_a": symbol_a.filter(is_ordered),
        "symbol_b": symbol_b.filter(is_ordered),
    }


def _score_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    for side in "ab":
        vector = struct(
            map_from_arrays("days", "returns").alias("returns"), "norm"
        ).alias(side)
        pairs = pairs.join(
            series.select(col("symbol").alias(f"symbol_{side}"), vector),
            f"symbol_{side}",
        )
    daily_products = map_zip_with(
        "a.returns", "b.returns", lambda _, a, b: coalesce(a * b, lit(0.0))
    )
    dot_product = aggregate(
        map_values(daily_products), lit(0.0), lambda acc, x: acc + x
    )
    similarity = with_pushdown_barrier(dot_product / (col("a.norm") * col("b.norm")))
    return pairs.select("symbol_a", "symbol_b", similarity.alias("similarity"))
