"""Stage bars using each extract run's parameters and compute per-run load statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from tickframe.functions.id_bits import bit_mask, word_index
from tickframe.functions.labels import first_matching_label
from tickframe.operators import cleaning, extract
from tickframe.operators.keys import get_latest_per_key
from tickframe.schemas import BAR_KEY, MEASURE_COLUMNS

ACTIONS = ("inserted", "updated", "stale")

_IDS_PER_SLICE = 2**20


def stage_bars_by_run(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest valid fetch per run and bar, limited to that run's symbol list and lookback window."""
    # Avoid broadcasting requests: the optimizer underestimates their size by assuming one symbol per run.
    requested = cleaning.clean(records).join(
        extract.requests(runs).hint("merge"), ["run_id", "symbol"]
    )
    in_lookback = requested.where(
        extract.is_within_lookback(col("as_of"), col("lookback_days"))
    )
    fetches = in_lookback.select(
        "run_id", *BAR_KEY, *MEASURE_COLUMNS, *cleaning.FETCH_ORDER
    )
    return get_latest_per_key(fetches, ("run_id", *BAR_KEY), cleaning.FETCH_ORDER)


def classify_merge_actions(
    staged: DataFrame, target: DataFrame, ids_per_slice: int = _IDS_PER_SLICE
) -> DataFrame:
    """Return ``run_id`` and ``action`` for each staged row, as if merged into the price table in ingestion order.

    The bar key is skewed because nearly every run fetches the index fund. Each bar's rows are therefore sorted within
    bounded slices of record IDs, and only each slice's latest fetch time is propagated to later slices.
    """
    sliced = staged.select(
        "run_id",
        *BAR_KEY,
        *cleaning.FETCH_ORDER,
        expr(f"record_id DIV {ids_per_slice} AS slice"),
    )
    preceding_slices = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*BAR_KEY, "slice")
        .orderBy("record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    stored_fetch_ts = when(col("record_id").isNotNull(), col("load_ts")).alias(
        "stored_fetch"
    )
    slice_state = (
        sliced.groupBy(*BAR_KEY, "slice")
        .agg(F.max(F.max("fetched_at")).over(preceding_slices).alias("earlier_fetch"))
        .join(
            target.select(*BAR_KEY, lit(True).alias("is_stored"), stored_fetch_ts),
            list(BAR_KEY),
            "left",
        )
    )
    last_applied_ts = greatest(
        F.max("fetched_at").over(preceding_rows), "earlier_fetch", "stored_fetch"
    )
    action = first_matching_label(
        {
            "inserted": col("is_stored").isNull() & last_applied_ts.isNull(),
            "stale": last_applied_ts > col("fetched_at"),
        },
        otherwise="updated",
    )
    return sliced.join(slice_state, [*BAR_KEY, "slice"]).select(
        "run_id", action.alias("action")
    )


def build_run_ledger(
    runs: DataFrame, records: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per run with counts of distinct records, staged rows and rows per merge action."""
    record_id = col("record_id")
    id_bitmaps = records.groupBy("run_id", word_index(record_id)).agg(
        bit_or(bit_mask(record_id)).alias("seen")
    )
    record_counts = id_bitmaps.groupBy("run_id").agg(
        F.sum(bit_count("seen")).alias("record_count")
    )
    count_exprs = (
        count_if(col("action") == action).alias(f"{action}_rows") for action in ACTIONS
    )
    action_counts = actions.groupBy("run_id").agg(
        count("*").alias("staged_rows"), *count_exprs
    )
    return (
        runs.select("run_id")
        .join(record_counts, "run_id", "left")
        .join(action_counts, "run_id", "left")
        .fillna(0)
    )
