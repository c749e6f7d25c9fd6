"""Reference SQL for the expected output of the streaming jobs after all input is processed."""

from towerlake.queries.common_sql import (
    SCORES,
    SILVER,
    hourly_gold_sql,
    validated_rows_sql,
    parsed_lines_sql,
)
from towerlake.queries.landing_sql import AUDITED_FILES

_LANDED_LINES = f"""(
    SELECT source_path, file_date, unnest(lines[2:]) AS line_text
    FROM {AUDITED_FILES} WHERE problems IN ('', 'several_files')
)"""

LANDED_ROWS = f"""
SELECT source_path, file_date, tower_id, region, epoch_seconds, signal_strength, data_volume_mb,
    corrupt_record
FROM {parsed_lines_sql(_LANDED_LINES)}"""

ROUTED_ROW_COUNTS = f"""
SELECT if(quality_errors = '', 'accepted', 'quarantine') AS sink, run_id, quality_status,
    quality_errors, count(*) AS row_count
FROM {validated_rows_sql(duplicates=False)} GROUP BY ALL"""

HOURLY_GOLD = f"SELECT * EXCLUDE (event_date) FROM {hourly_gold_sql(SILVER)}"

ANOMALY_ALERTS = f"""
SELECT region, event_hour_utc, baseline_count, COLUMNS('_robust_z$'), anomaly_reasons
FROM {SCORES} WHERE anomaly_status = 'ANOMALY'"""

INCIDENT_STATES = """
SELECT feed_id, run_id, stage, failures, opened_at,
    min(completed_timestamp_utc) FILTER (
        status = 'SUCCESS' AND completed_timestamp_utc >= last_failed_at
    ) AS recovered_at,
    if(recovered_at IS NULL, 'OPEN', 'RECOVERED') AS state
FROM (
    SELECT feed_id, run_id, stage, count(DISTINCT completed_timestamp_utc) AS failures,
        min(completed_timestamp_utc) AS opened_at, max(completed_timestamp_utc) AS last_failed_at
    FROM run_log WHERE status = 'FAILED' GROUP BY ALL
) JOIN run_log USING (feed_id, run_id, stage)
GROUP BY feed_id, run_id, stage, failures, opened_at"""

TOWER_SILENCES = """
SELECT region, tower_id, last_seen, resumed_at, gap // 1000000 AS silent_seconds
FROM (
    SELECT region, tower_id, event_timestamp_utc AS last_seen,
        lead(last_seen) OVER (PARTITION BY region, tower_id ORDER BY last_seen) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(last_seen) OVER ())) - epoch_us(last_seen) AS gap
    FROM silver_archive
) WHERE gap > 10800000000"""
