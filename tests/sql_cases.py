"""Map every job and report that can be expressed in SQL to its reference query."""

from tickframe.plans import (
    bar_history,
    bar_history_sql,
    dashboards,
    dashboards_sql,
    forecasts,
    forecasts_sql,
    price_load,
    price_load_sql,
    price_models,
    price_models_sql,
    price_steps,
    price_steps_sql,
    quality,
    quality_sql,
    quotes,
    quotes_sql,
    search,
    search_sql,
    search_steps,
    search_steps_sql,
    sessions,
    sessions_sql,
    table_steps,
    table_steps_sql,
)
from tickframe.streaming import prices as price_streams
from tickframe.streaming import prices_sql as price_streams_sql
from tickframe.streaming import search as search_streams
from tickframe.streaming import search_sql as search_streams_sql
from tickframe.streaming import sessions as session_streams
from tickframe.streaming import sessions_sql as session_streams_sql

EXPECTED_SQL = {
    price_load.job_price_load: price_load_sql.LOADED_PRICES,
    price_load.lookback_extract: price_load_sql.REQUESTED_BARS,
    price_load.extract_coverage: price_load_sql.EXTRACT_COVERAGE,
    price_load.clean_bars: price_load_sql.CLEAN_BARS,
    price_load.rejected_bars: price_load_sql.REJECTED_BARS,
    price_load.merge_actions: price_load_sql.MERGE_ACTIONS,
    price_load.price_load_catch_up: price_load_sql.LOAD_LEDGER,
    price_models.job_price_indicators: price_models_sql.METRICS_AFTER_LOAD,
    price_models.job_price_dashboard: price_models_sql.MONTHLY_OVERVIEW,
    price_load.job_watchlist_load: price_load_sql.RUN_LEDGER,
    price_models.job_price_models: price_models_sql.MODEL_RUN_REPORT,
    price_models.price_metrics: price_models_sql.PRICE_METRICS,
    price_models.sorted_metrics: price_models_sql.SORTED_METRICS,
    price_models.metrics_incremental_refresh: price_models_sql.REFRESHED_METRICS,
    bar_history.bar_snapshot: bar_history_sql.HISTORY_AFTER_SNAPSHOT,
    bar_history.snapshot_changes: bar_history_sql.SNAPSHOT_CHANGES,
    bar_history.bar_history_backfill: bar_history_sql.BACKFILLED_HISTORY,
    bar_history.feed_glitches: bar_history_sql.REVERTED_VERSIONS,
    bar_history.bars_as_of: bar_history_sql.BARS_AS_OF,
    bar_history.bar_restatements: bar_history_sql.RESTATEMENTS,
    bar_history.history_integrity_audit: bar_history_sql.VERSION_DISCONTINUITIES,
    bar_history.point_in_time_closes: bar_history_sql.MONTH_END_CLOSES,
    bar_history.restatement_impact: bar_history_sql.RESTATEMENT_IMPACT,
    dashboards.gain_loss_averages: dashboards_sql.GAIN_LOSS_AVERAGES,
    dashboards.monthly_volume: dashboards_sql.MONTHLY_VOLUME,
    dashboards.chart_series: dashboards_sql.CHART_SERIES,
    dashboards.rsi_bands: dashboards_sql.RSI_BANDS,
    dashboards.weekly_bars: dashboards_sql.WEEKLY_BARS,
    dashboards.latest_indicators: dashboards_sql.LATEST_INDICATORS,
    dashboards.smoothed_rsi: dashboards_sql.SMOOTHED_RSI,
    dashboards.rsi_episodes: dashboards_sql.RSI_EPISODES,
    dashboards.moving_average_crossovers: dashboards_sql.CROSSOVERS,
    dashboards.moving_average_backtest: dashboards_sql.CROSSOVER_BACKTEST,
    dashboards.return_risk_summary: dashboards_sql.RISK_SUMMARY,
    dashboards.price_interval_breaches: dashboards_sql.INTERVAL_BREACHES,
    dashboards.daily_top_movers: dashboards_sql.TOP_MOVERS,
    dashboards.market_breadth: dashboards_sql.MARKET_BREADTH,
    quality.check_unique_symbol_date: quality_sql.DUPLICATE_BAR_KEYS,
    quality.check_null_counts: quality_sql.NULL_COUNTS,
    quality.check_not_null: quality_sql.ROWS_WITH_NULLS,
    quality.missing_trading_days: quality_sql.MISSING_TRADING_DAYS,
    quality.price_source_reconciliation: quality_sql.CLOSE_PRICE_MISMATCHES,
    quotes.job_recent_quotes: quotes_sql.RECENT_QUOTES,
    quotes.quote_entries: quotes_sql.QUOTE_ENTRIES,
    forecasts.job_history_refresh: forecasts_sql.PRICE_HISTORY,
    forecasts.job_forecast: forecasts_sql.ACTUALS_AND_FORECASTS,
    forecasts.forecast_series_status: forecasts_sql.SERIES_STATUS,
    forecasts.forecast_fit: forecasts_sql.DRIFT_MODEL,
    forecasts.forecast_predict: forecasts_sql.DRIFT_FORECASTS,
    forecasts.forecast_drift_baseline: forecasts_sql.DRIFT_FORECASTS,
    forecasts.forecast_evaluation: forecasts_sql.HOLDOUT_PREDICTIONS,
    forecasts.forecast_rolling_backtest: forecasts_sql.ROLLING_BACKTEST,
    forecasts.forecast_vs_actuals: forecasts_sql.FORECASTS_WITH_STORED_CLOSES,
    sessions.job_session_load: sessions_sql.TABLES_AFTER_LOAD,
    sessions.job_session_reports: sessions_sql.WEEKLY_TRAFFIC_AFTER_LOAD,
    sessions.job_sessions: sessions_sql.SUMMARY_OF_DELIVERIES,
    sessions.job_session_summary: sessions_sql.AUDITED_CANDIDATE,
    sessions.session_summary: sessions_sql.JOINED_SESSIONS,
    sessions.session_summary_repair: sessions_sql.DEDUPLICATED_SUMMARY,
    sessions.session_line_rejects: sessions_sql.BAD_LINES,
    sessions.session_key_audit: sessions_sql.KEY_AUDIT,
    sessions.unmatched_sessions: sessions_sql.UNMATCHED_SESSIONS,
    sessions.weekly_active_users: sessions_sql.WEEKLY_ACTIVE_USERS,
    sessions.channel_monthly_traffic: sessions_sql.CHANNEL_TRAFFIC,
    sessions.first_last_channel: sessions_sql.FIRST_AND_LAST_CHANNELS,
    sessions.cohort_retention: sessions_sql.COHORT_RETENTION,
    sessions.approx_heavy_users: sessions_sql.HEAVY_USERS,
    search.job_search_documents: search_sql.SEARCH_DOCUMENTS,
    search.job_vector_search: search_sql.FORMATTED_HITS,
    search.catalog_tags: search_sql.CATALOG_TAGS,
    search.vector_store_build: search_sql.VECTOR_STORE,
    search.vector_upsert: search_sql.VECTOR_STORE,
    search.vector_store_sync: search_sql.SYNC_ACTIONS,
    search.vector_top_k: search_sql.TOP_HITS,
    search.similarity_join: search_sql.SIMILAR_PAIRS,
    search.filtered_search: search_sql.RECENT_MOVIE_HITS,
    price_streams.stream_bar_upsert: price_streams_sql.LIVE_BARS,
    price_streams.stream_price_metrics: price_streams_sql.PRICE_BOARD,
    price_streams.stream_close_corrections: price_streams_sql.CLOSE_CORRECTIONS,
    price_streams.stream_feed_health: price_streams_sql.FEED_HEALTH,
    session_streams.stream_session_load: session_streams_sql.VALID_LINES,
    session_streams.stream_session_summary: session_streams_sql.DISTINCT_PAIRS,
    session_streams.stream_hourly_sessions: session_streams_sql.HOURLY_SESSIONS,
    search_streams.stream_standing_searches: search_streams_sql.SAVED_QUERY_HITS,
    price_steps.parse_symbol_list: price_steps_sql.REQUESTED_SYMBOLS,
    price_steps.source_daily_bars: price_steps_sql.DISTINCT_REQUESTED_BARS,
    price_steps.to_trading_date: price_steps_sql.TRADING_DATES,
    price_steps.nan_to_null: price_steps_sql.FINITE_MEASURES,
    price_steps.require_columns: price_steps_sql.RECORDS_WITH_REQUIRED_COLUMNS,
    price_steps.drop_missing_close: price_steps_sql.RECORDS_WITH_CLOSE,
    price_steps.filter_valid_bars: price_steps_sql.PLAUSIBLE_RECORDS,
    price_steps.staged_bars: price_steps_sql.STAGED_BARS,
    price_steps.symbol_date_key: price_steps_sql.KEYED_BARS,
    price_steps.price_change: price_steps_sql.PRICE_CHANGES,
    price_steps.gain_loss_split: price_steps_sql.GAINS_AND_LOSSES,
    price_steps.moving_avg_7d: price_steps_sql.SHORT_MOVING_AVERAGES,
    price_steps.moving_avg_30d: price_steps_sql.LONG_MOVING_AVERAGES,
    price_steps.pct_change: price_steps_sql.DAILY_RETURNS,
    price_steps.rsi_14: price_steps_sql.RELATIVE_STRENGTH_INDEX,
    price_steps.source_quote_json: price_steps_sql.RAW_QUOTE_ENTRIES,
    price_steps.latest_90_bars: price_steps_sql.LATEST_QUOTE_ENTRIES,
    price_steps.source_price_history: price_steps_sql.RECENT_HISTORY,
    price_steps.flatten_history: price_steps_sql.ALL_FRAME_ROWS,
    price_steps.strip_series_quotes: price_steps_sql.SERIES_LABELS,
    price_steps.training_projection: price_steps_sql.TRAINING_ROWS,
    price_steps.forecast_metrics: price_steps_sql.HOLDOUT_ERRORS,
    table_steps.scan_named_table: table_steps_sql.STORED_BARS,
    table_steps.table_row_count: table_steps_sql.ROW_COUNTS,
    table_steps.table_preview: table_steps_sql.FIRST_BARS,
    table_steps.create_table_defaults: table_steps_sql.BARS_WITH_DEFAULT_SOURCE,
    table_steps.stage_batch: table_steps_sql.STAGED_BATCH,
    table_steps.ctas_replace: table_steps.LOADS_BY_SOURCE,
    table_steps.audited_swap: table_steps_sql.CURRENT_BARS,
    table_steps.check_most_repeated_key: table_steps_sql.MOST_DUPLICATED_KEY,
    table_steps.check_duplicate_key_count: table_steps_sql.DUPLICATE_KEY_COUNT,
    table_steps.check_suite: price_models_sql.CHECK_RESULTS,
    search_steps.pad_missing_columns: search_steps_sql.NULL_FILLED_CATALOG,
    search_steps.normalize_document_id: search_steps_sql.DOCUMENT_IDS,
    search_steps.coalesce_and_strip: search_steps_sql.CLEANED_TEXTS,
    search_steps.drop_empty_documents: search_steps_sql.ROWS_WITH_CONTENT,
    search_steps.extract_json_names: search_steps_sql.NAME_LISTS,
    search_steps.join_first_names: search_steps_sql.JOINED_NAMES,
    search_steps.compose_labelled_text: search_steps_sql.LABELLED_TEXTS,
    search_steps.build_search_documents: search_steps_sql.LATEST_DOCUMENTS,
    search_steps.normalize_vectors: search_steps_sql.UNIT_VECTORS,
}
