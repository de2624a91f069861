"""DuckDB SQL equivalents of the ``sessions`` plans."""

_FIELD_PATTERN = '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?)'
_QUOTED_FIELD_PATTERN = '(?s)^"((?:[^"]|"")*)"(.*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

PARSED_LINES = f"""split_lines AS (
    SELECT DISTINCT *, regexp_full_match(line_text || ',', '({_FIELD_PATTERN},)+') AS well_formed,
        [nullif(if(f ^@ '"', replace(regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 2), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS fields
    FROM session_lines WHERE line_no <> 1),
parsed AS (
    SELECT delivery_id, file_kind, line_no, line_text, file_kind = 'channels' AS is_channel,
        if(is_channel AND regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL)
            AS user_id,
        fields[if(is_channel, 2, 1)] AS session_id, fields[3] AS channel,
        if(NOT is_channel AND regexp_full_match(fields[2], '{_TIMESTAMP_PATTERN}') AND fields[2] >= '0001',
            try_cast(fields[2] AS TIMESTAMP), NULL) AS ts,
        CASE WHEN NOT well_formed OR (file_kind, len(fields)) NOT IN (('channels', 3), ('times', 2))
                THEN 'bad_shape'
            WHEN is_channel AND user_id IS NULL THEN 'bad_user_id'
            WHEN length(session_id) > 32 OR length(channel) > 32 THEN 'too_long'
            WHEN NOT is_channel AND fields[2] IS NOT NULL AND ts IS NULL THEN 'bad_ts' END AS reason
    FROM split_lines),
accepted AS (FROM parsed QUALIFY count(reason) OVER (PARTITION BY delivery_id) = 0)"""

_SESSIONS = """undisputed AS (
    SELECT user_id, session_id, channel, ts
    FROM (SELECT DISTINCT * FROM session_channels) JOIN (SELECT DISTINCT * FROM session_times) USING (session_id)
    QUALIFY count(*) OVER (PARTITION BY session_id) = 1),
sessions AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id) AS session_no
    FROM undisputed WHERE ts IS NOT NULL)"""

TABLES_AFTER_LOAD = f"""WITH {PARSED_LINES}
SELECT file_kind, user_id, session_id, channel, ts FROM accepted
UNION ALL BY NAME SELECT 'channels' AS file_kind, * FROM session_channels
UNION ALL BY NAME SELECT 'times' AS file_kind, * FROM session_times"""

SUMMARY_OF_DELIVERIES = f"""WITH {PARSED_LINES}
SELECT channels.user_id, session_id, channels.channel, times.ts
FROM accepted AS channels JOIN accepted AS times USING (session_id)
WHERE channels.is_channel AND NOT times.is_channel
QUALIFY count(*) OVER () = count(DISTINCT session_id) OVER ()"""

JOINED_SESSIONS = """SELECT user_id, session_id, channel, ts
FROM session_channels JOIN session_times USING (session_id)"""

AUDITED_CANDIDATE = f"""SELECT *, max(key_rows) OVER () = 1 AS published
FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS key_rows FROM ({JOINED_SESSIONS}))"""

DEDUPLICATED_SUMMARY = f"WITH {_SESSIONS} FROM undisputed"

BAD_LINES = f"""WITH {PARSED_LINES}
SELECT delivery_id, file_kind, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL"""

KEY_AUDIT = f"""WITH keys AS (
    SELECT relation_name, session_id, count(*) AS cnt FROM (
        SELECT 'session_channels' AS relation_name, session_id FROM session_channels
        UNION ALL SELECT 'session_times', session_id FROM session_times
        UNION ALL SELECT 'joined', session_id FROM ({JOINED_SESSIONS}))
    GROUP BY ALL)
SELECT relation_name, coalesce(sum(cnt), 0)::BIGINT AS row_count,
    first(session_id ORDER BY cnt DESC, session_id NULLS FIRST) AS top_key, coalesce(max(cnt), 0) AS top_count,
    count(*) FILTER (cnt > 1) AS repeated_keys, repeated_keys = 0 AS passed
FROM (SELECT unnest(['session_channels', 'session_times', 'joined']) AS relation_name)
    LEFT JOIN keys USING (relation_name)
GROUP BY relation_name"""

UNMATCHED_SESSIONS = """SELECT session_id, 'session_channels' AS found_in, count(*) AS row_count,
    min(user_id) AS user_id, NULL::TIMESTAMP AS ts
FROM session_channels ANTI JOIN session_times USING (session_id) WHERE session_id IS NOT NULL GROUP BY session_id
UNION ALL
SELECT session_id, 'session_times', count(*), NULL, min(ts)
FROM session_times ANTI JOIN session_channels USING (session_id) WHERE session_id IS NOT NULL GROUP BY session_id"""

WEEKLY_ACTIVE_USERS = f"""WITH {_SESSIONS}, weeks AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS visits, min(session_no) = 1 AS is_new
    FROM sessions GROUP BY ALL)
SELECT week_start, sum(visits)::BIGINT AS session_count, count(*) AS active_users,
    count(*) FILTER (is_new) AS new_users,
    count(*) FILTER ((user_id, week_start) IN (SELECT (user_id, week_start + 7) FROM weeks)) AS retained_users
FROM weeks GROUP BY week_start"""

CHANNEL_TRAFFIC = f"""WITH {_SESSIONS}
SELECT month_start, channel, count(*) AS session_count, count(DISTINCT user_id) AS user_count,
    session_count / sum(count(*)) OVER (PARTITION BY month_start) AS session_share
FROM sessions GROUP BY month_start, channel"""

FIRST_AND_LAST_CHANNELS = f"""WITH {_SESSIONS}
SELECT user_id, arg_min_null(channel, session_no) AS first_channel, min(ts) AS first_ts,
    arg_max_null(channel, session_no) AS last_channel, max(ts) AS last_ts,
    count(*) AS session_count, count(DISTINCT channel) AS channel_count
FROM sessions GROUP BY user_id"""

COHORT_RETENTION = f"""WITH {_SESSIONS}, members AS (
    SELECT user_id, month_start AS cohort_month, channel AS first_channel,
        count(*) OVER (PARTITION BY month_start, channel) AS cohort_size
    FROM sessions WHERE session_no = 1)
SELECT cohort_month, first_channel, date_diff('month', cohort_month, month_start)::INT AS months_since,
    cohort_size, count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN sessions USING (user_id) GROUP BY cohort_month, first_channel, months_since, cohort_size"""

HEAVY_USERS = """SELECT user_id, count(*) AS estimated_rows FROM session_channels
GROUP BY user_id HAVING 200 * count(*) >= (SELECT count(*) FROM session_channels)"""

WEEKLY_TRAFFIC_AFTER_LOAD = f"""WITH loaded AS (SELECT DISTINCT * FROM ({TABLES_AFTER_LOAD})),
undisputed AS (
    SELECT channels.user_id, channels.channel, date_trunc('week', times.ts)::DATE AS week_start
    FROM loaded AS channels JOIN loaded AS times USING (session_id)
    WHERE channels.file_kind = 'channels' AND times.file_kind = 'times'
    QUALIFY count(*) OVER (PARTITION BY session_id) = 1),
sessions AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS first_week FROM undisputed WHERE week_start IS NOT NULL)
SELECT week_start, channel, count(*) AS session_count, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (week_start = first_week) AS new_users
FROM sessions GROUP BY ALL"""
