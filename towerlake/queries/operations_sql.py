"""Plain SQL equivalents of the operational queries."""

from towerlake.queries.common_sql import scores_sql

_RUN_DATES = """(
    SELECT feed_id, run_id, min(processing_date) AS processing_date
    FROM manifest_events GROUP BY ALL
)"""

MANIFEST_LATEST_SUCCESS = """
WITH successes AS (FROM manifest_events WHERE status = 'SUCCESS')
SELECT *, EXISTS (
    FROM successes o
    WHERE o.feed_id = s.feed_id AND o.processing_date = s.processing_date
        AND o.source_sha256 <> s.source_sha256 AND o.event_timestamp_utc > s.succeeded_at
) AS superseded
FROM (
    SELECT feed_id, source_sha256, run_id, processing_date, event_timestamp_utc AS succeeded_at,
        count(DISTINCT run_id) OVER (PARTITION BY feed_id, source_sha256) AS successful_runs
    FROM successes
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, source_sha256
        ORDER BY event_timestamp_utc DESC, run_id DESC, processing_date DESC
    ) = 1
) s"""

MANIFEST_ATTEMPTS = """
SELECT feed_id, run_id,
    row_number() OVER (PARTITION BY feed_id, run_id ORDER BY started_at)::INT AS attempt,
    started_at, CASE WHEN next_status <> 'RUNNING' THEN next_time END AS ended_at,
    if(ended_at IS NULL, 'UNFINISHED', next_status) AS outcome,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (
    SELECT *, lead(status) OVER run AS next_status, lead(started_at) OVER run AS next_time
    FROM (
        SELECT DISTINCT feed_id, run_id, status, event_timestamp_utc AS started_at
        FROM manifest_events WHERE status IN ('RUNNING', 'FAILED', 'SUCCESS')
    )
    WINDOW run AS (PARTITION BY feed_id, run_id ORDER BY started_at, status <> 'RUNNING', status)
) WHERE status = 'RUNNING'"""

OVERLAPPING_RUNS = f"""
WITH active AS (
    SELECT *, coalesce(ended_at, started_at + INTERVAL 2 HOURS) AS active_to
    FROM ({MANIFEST_ATTEMPTS})
)
SELECT feed_id, a.run_id AS first_run_id, a.attempt AS first_attempt,
    b.run_id AS second_run_id, b.attempt AS second_attempt,
    (epoch_us(least(a.active_to, b.active_to)) - epoch_us(b.started_at)) / 1e6 AS overlap_seconds,
    a.outcome = 'SUCCESS' AND b.outcome = 'SUCCESS' AS both_succeeded
FROM active a JOIN active b USING (feed_id)
WHERE a.run_id <> b.run_id AND (a.started_at, a.run_id) < (b.started_at, b.run_id)
    AND overlap_seconds > 0"""

FAILURE_HEADLINES = f"""
SELECT feed_id, run_id, stage, processing_date, completed_timestamp_utc AS failed_at,
    coalesce(error_message, 'Task completed with status FAILED') AS message,
    '[FAILED] feed-' || feed_id || ' / ' || stage || ': ' || message AS alert_text
FROM (SELECT DISTINCT * FROM run_log WHERE status = 'FAILED')
LEFT JOIN {_RUN_DATES} USING (feed_id, run_id)"""

INCIDENT_DEDUP = f"""
SELECT feed_id, run_id, stage, processing_date,
    count(DISTINCT completed_timestamp_utc) AS failures,
    min(completed_timestamp_utc) AS first_failed_at, max(completed_timestamp_utc) AS last_failed_at,
    first(error_type ORDER BY completed_timestamp_utc, error_type NULLS LAST) AS error_type
FROM run_log LEFT JOIN {_RUN_DATES} USING (feed_id, run_id)
WHERE status = 'FAILED' GROUP BY ALL"""

RECOVERY_NOTICES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed_id, processing_date, stage ORDER BY ended_at, status, run_id
    ) AS place
    FROM (
        SELECT DISTINCT feed_id, run_id, stage, status, completed_timestamp_utc AS ended_at
        FROM run_log WHERE status IN ('FAILED', 'SUCCESS')
    ) JOIN {_RUN_DATES} USING (feed_id, run_id)
), successes AS (
    SELECT *, lag(place, 1, 0) OVER (
        PARTITION BY feed_id, processing_date, stage ORDER BY place
    ) AS previous_place
    FROM numbered WHERE status = 'SUCCESS'
)
SELECT feed_id, processing_date, stage, s.ended_at AS recovered_at, s.run_id,
    count(*) AS failed_attempts, min(f.ended_at) AS first_failed_at
FROM successes s JOIN numbered f USING (feed_id, processing_date, stage)
WHERE f.place > s.previous_place AND f.place < s.place GROUP BY ALL"""

RECOVERY_HEADLINES = f"""
SELECT feed_id, run_id, stage, processing_date, recovered_at,
    'Succeeded after ' || failed_attempts || ' failed attempt(s)' AS message,
    '[RECOVERED] feed-' || feed_id || ' / ' || stage || ': ' || message AS alert_text
FROM ({RECOVERY_NOTICES})"""

INCIDENT_CONTEXT = """
SELECT f.*, last_success_run_id, last_success_at, check_name, observed_value, expected_value
FROM (
    SELECT DISTINCT feed_id, run_id, stage, started_timestamp_utc AS started_at,
        completed_timestamp_utc AS failed_at
    FROM run_log WHERE status = 'FAILED'
) f
LEFT JOIN LATERAL (
    SELECT m.run_id AS last_success_run_id, event_timestamp_utc AS last_success_at
    FROM manifest_events m
    WHERE m.feed_id = f.feed_id AND status = 'SUCCESS' AND event_timestamp_utc < failed_at
    ORDER BY event_timestamp_utc DESC, m.run_id DESC LIMIT 1
) ON true
LEFT JOIN LATERAL (
    SELECT check_name, observed_value, expected_value FROM quality_log q
    WHERE q.feed_id = f.feed_id AND q.run_id = f.run_id AND status = 'FAIL'
        AND check_timestamp_utc BETWEEN started_at AND failed_at
    ORDER BY check_name, observed_value NULLS LAST, expected_value NULLS LAST LIMIT 1
) ON true"""

NOTICE_OUTBOX = f"""
WITH attempts AS MATERIALIZED (
    FROM ({INCIDENT_CONTEXT}) LEFT JOIN {_RUN_DATES} USING (feed_id, run_id)
), raised AS (
    SELECT feed_id, run_id, stage, 'FAILED' AS status, failed_at AS raised_at, 'on_call' AS channel,
        processing_date, check_name, observed_value, expected_value
    FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, run_id, stage ORDER BY failed_at, started_at
    ) = 1
    UNION ALL
    SELECT feed_id, r.run_id, stage, 'RECOVERED', recovered_at, 'on_call',
        processing_date, check_name, observed_value, expected_value
    FROM ({RECOVERY_NOTICES}) r JOIN attempts a USING (feed_id, processing_date, stage)
    WHERE failed_at = first_failed_at
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, processing_date, stage, recovered_at ORDER BY started_at, a.run_id
    ) = 1
    UNION ALL
    SELECT feed_id, run_id, stage, status, check_timestamp_utc, 'operations',
        processing_date, check_name, observed_value, expected_value
    FROM quality_log LEFT JOIN {_RUN_DATES} USING (feed_id, run_id) WHERE status = 'WARN'
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, run_id, check_name
        ORDER BY check_timestamp_utc, stage, observed_value NULLS LAST, expected_value NULLS LAST
    ) = 1
)
SELECT *, (
    SELECT m.run_id FROM manifest_events m
    WHERE m.feed_id = raised.feed_id AND m.status = 'SUCCESS' AND event_timestamp_utc < raised_at
    ORDER BY event_timestamp_utc DESC, m.run_id DESC LIMIT 1
) AS last_success_run_id
FROM raised"""

QUALITY_ALERT_ROUTING = """
SELECT * EXCLUDE (last_raised_at), EXISTS (
    FROM quality_log q
    WHERE (q.feed_id, q.run_id, q.check_name) = (a.feed_id, a.run_id, a.check_name)
        AND status = 'PASS' AND check_timestamp_utc > last_raised_at
) AS cleared
FROM (
    SELECT feed_id, run_id, check_name,
        if(bool_or(status = 'FAIL'), 'on_call', 'operations') AS channel,
        count(DISTINCT check_timestamp_utc) AS occurrences,
        min(check_timestamp_utc) AS first_raised_at, max(check_timestamp_utc) AS last_raised_at
    FROM quality_log WHERE status IN ('WARN', 'FAIL') GROUP BY ALL
) a"""

RUN_HEALTH = """
WITH stages AS (
    SELECT feed_id, run_id, stage, last(status ORDER BY completed_timestamp_utc, status = 'FAILED')
        AS status
    FROM run_log GROUP BY ALL
), checks AS (
    SELECT feed_id, run_id, check_name, last(status ORDER BY check_timestamp_utc, status = 'FAIL')
        AS status
    FROM quality_log GROUP BY ALL
), runs AS (
    SELECT feed_id, run_id, skipped,
        coalesce(string_agg(stage, ',' ORDER BY step) FILTER (status = 'FAILED'), '')
            AS failed_stages,
        coalesce(string_agg(stage, ',' ORDER BY step) FILTER (status IS NULL), '')
            AS missing_stages,
        count(status) AS logged_stages
    FROM (
        SELECT feed_id, run_id, bool_or(status = 'SKIPPED') AS skipped, unnest(range(5)) AS step,
            unnest(['bronze', 'silver', 'gold-hourly', 'gold-daily', 'monitoring']) AS stage
        FROM run_log GROUP BY feed_id, run_id
    ) LEFT JOIN stages USING (feed_id, run_id, stage) GROUP BY ALL
)
SELECT feed_id, run_id, failed_stages, missing_stages, coalesce(failed, 0) AS failed_checks,
    CASE WHEN failed_stages <> '' OR failed_checks > 0 THEN 'FAILED'
         WHEN logged_stages = 0 AND skipped THEN 'SKIPPED'
         WHEN logged_stages < 5 THEN 'INCOMPLETE' ELSE 'HEALTHY' END AS verdict
FROM runs LEFT JOIN (
    SELECT feed_id, run_id, count(*) AS failed FROM checks WHERE status = 'FAIL' GROUP BY ALL
) USING (feed_id, run_id)"""

RERUN_PLAN = f"""
SELECT feed_id, processing_date, attempts, run_id AS last_run_id,
    CASE WHEN run_id IS NULL THEN 'NO_RECORD' WHEN verdict = 'HEALTHY' THEN 'MENDED'
         WHEN failed_checks > 0 THEN 'INVESTIGATE' WHEN attempts >= 3 THEN 'ESCALATE'
         ELSE 'RETRY' END AS action
FROM (
    SELECT feed_id, processing_date,
        count(DISTINCT (run_id, event_timestamp_utc)) FILTER (status = 'RUNNING') AS attempts,
        last(run_id ORDER BY event_timestamp_utc, run_id) AS run_id
    FROM (
        SELECT feed_id, DATE '2024-10-07' + unnest(range(28))::INT AS processing_date
        FROM (
            SELECT feed_id FROM manifest_events UNION SELECT feed_id FROM run_log
            UNION SELECT feed_id FROM quality_log
        )
    ) LEFT JOIN manifest_events USING (feed_id, processing_date)
    GROUP BY feed_id, processing_date HAVING count(*) FILTER (status = 'SUCCESS') = 0
) LEFT JOIN ({RUN_HEALTH}) USING (feed_id, run_id)"""

STAGE_STATISTICS = """
SELECT log_date, stage, attempts, failures,
    seconds[(len(seconds) + 1) // 2] AS median_seconds,
    seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds,
    seconds[-1] AS max_seconds, rows_written
FROM (
    SELECT started_timestamp_utc::DATE AS log_date, stage, count(*) AS attempts,
        count(*) FILTER (status = 'FAILED') AS failures,
        list_sort(list(
            (epoch_us(completed_timestamp_utc) - epoch_us(started_timestamp_utc)) / 1e6
        ) FILTER (status = 'SUCCESS')) AS seconds,
        coalesce(sum(
            CASE WHEN status = 'SUCCESS' AND json_type(member) LIKE '%BIGINT'
                 THEN member::BIGINT END
        ), 0)::BIGINT AS rows_written
    FROM (
        SELECT DISTINCT *, json_extract(
            CASE WHEN json_valid(details_json) THEN details_json END,
            if(stage = 'silver', '$.published_rows', '$.rows')
        ) AS member
        FROM run_log WHERE status IN ('SUCCESS', 'FAILED')
    ) GROUP BY ALL
)"""

_LOGGED_COUNTS = """(
    SELECT DISTINCT *,
        try_cast(regexp_extract(observed_value, '''input_rows'': ([0-9]+)', 1) AS BIGINT) AS total,
        try_cast(regexp_extract(observed_value, '''invalid_rows'': ([0-9]+)', 1) AS BIGINT)
            AS invalid
    FROM quality_log
    WHERE check_name = 'row_quality_summary' AND observed_value LIKE '%}'
        AND total IS NOT NULL AND invalid IS NOT NULL
)"""

INVALID_RATE_TREND = f"""
SELECT *, if(input_rows = 0, 1, invalid_rows / input_rows) AS invalid_rate,
    if(sum(input_rows) OVER seven_days = 0, 1,
        sum(invalid_rows) OVER seven_days / sum(input_rows) OVER seven_days) AS invalid_rate_7d
FROM (
    SELECT feed_id, check_timestamp_utc::DATE AS check_date, count(*) AS checks,
        sum(total)::BIGINT AS input_rows, sum(invalid)::BIGINT AS invalid_rows
    FROM {_LOGGED_COUNTS} GROUP BY ALL
)
WINDOW seven_days AS (
    PARTITION BY feed_id ORDER BY check_date RANGE INTERVAL 6 DAYS PRECEDING
)"""

_FILE_SIZES = f"""(
    SELECT feed_id, processing_date AS event_date, processing_date::TIMESTAMP AS event_hour_utc,
        last(total ORDER BY check_timestamp_utc, total) AS input_rows
    FROM {_LOGGED_COUNTS} JOIN {_RUN_DATES} USING (feed_id, run_id) GROUP BY ALL
)"""

FILE_SIZE_SCORES = f"""
SELECT feed_id, event_date AS processing_date, input_rows, baseline_count,
    volume_median AS expected_rows, volume_robust_z AS robust_z,
    if(anomaly_status = 'ANOMALY' AND 4 * abs(input_rows - volume_median) < volume_median,
        'PASS', anomaly_status) AS anomaly_status
FROM {scores_sql(_FILE_SIZES, ("feed_id",), {"volume": "input_rows"})}"""
