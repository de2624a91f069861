"""Reconcile close prices across the three independent price sources."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, max_by

from tickframe.functions.numbers import finite_or_null
from tickframe.operators import frames, quotes
from tickframe.operators.keys import get_latest_per_key
from tickframe.operators.unions import union_all
from tickframe.schemas import BAR_KEY, PRICE_TYPE


def find_close_mismatches(
    stored_bars: DataFrame,
    price_frames: DataFrame,
    responses: DataFrame,
    tolerance: Decimal = Decimal("0.005"),
) -> DataFrame:
    """Return the bars whose stored, frame and quoted closes differ by at least ``tolerance``.

    The sources are unioned and aggregated once, which avoids three deduplications and two outer joins.
    """
    close = col("close_price")
    latest_responses = get_latest_per_key(
        responses.select("symbol", "response_id", "payload"),
        ["symbol"],
        ["response_id"],
    )
    sources = (
        stored_bars.select(*BAR_KEY, close.alias("stored_close"), "load_ts"),
        frames.get_daily_history(price_frames, ["close_price"]).select(
            *BAR_KEY, finite_or_null(close).alias("frame_close")
        ),
        quotes.entries(latest_responses, PRICE_TYPE).select(
            *BAR_KEY, close.alias("quote_close")
        ),
    )
    close_aggs = {
        "stored_close": max_by("stored_close", "load_ts"),
        "frame_close": F.max("frame_close").try_cast(PRICE_TYPE),
        "quote_close": F.max("quote_close"),
    }
    spread = greatest(*close_aggs) - least(*close_aggs)
    return (
        union_all(sources)
        .groupBy(*BAR_KEY)
        .agg(*(agg_expr.alias(name) for name, agg_expr in close_aggs.items()))
        .withColumn("spread", spread)
        .where((col("spread") >= tolerance) & (col("spread") > 0))
    )
