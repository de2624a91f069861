"""DuckDB SQL equivalents of the session streams' final outputs."""

from tickframe.plans.sessions_sql import JOINED_SESSIONS, PARSED_LINES

VALID_LINES = f"""WITH {PARSED_LINES}
SELECT delivery_id, file_kind, line_no, user_id, session_id, channel, ts FROM parsed WHERE reason IS NULL"""

DISTINCT_PAIRS = f"SELECT DISTINCT * FROM ({JOINED_SESSIONS})"

HOURLY_SESSIONS = """SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT session_id) AS session_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM session_times WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY hour_start"""
