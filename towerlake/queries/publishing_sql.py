"""SQL reference implementations of the publishing queries."""

from towerlake.queries.common_sql import (
    DAILY_MISMATCHES,
    GOLD_MEASURES,
    HOURLY_MISMATCHES,
    VALIDATED_ROWS,
    LATEST_VERSION_WINDOW,
    READING_KEY,
    SILVER,
    daily_gold_sql,
    hourly_gold_sql,
    validated_rows_sql,
    silver,
)

_NEWEST_RUN = """(
    SELECT run_id FROM bronze_readings ORDER BY processed_timestamp_utc DESC, run_id DESC LIMIT 1
)"""
_IS_AFFECTED = f"event_date IN (SELECT event_date FROM {VALIDATED_ROWS} WHERE run_id = {_NEWEST_RUN})"
_FAILED_RUNS = f"""(
    SELECT run_id FROM {VALIDATED_ROWS} GROUP BY ALL
    HAVING count(*) FILTER (quality_errors <> '') * 100 >= count(*)
)"""

SILVER_REBUILD = f"""
SELECT {READING_KEY}, event_date, signal_strength, data_volume_mb, run_id, quality_status
FROM {SILVER}"""

SILVER_PUBLISH = (
    f"{SILVER_REBUILD} WHERE {_IS_AFFECTED} AND {_NEWEST_RUN} NOT IN {_FAILED_RUNS}"
)

SILVER_MERGE_CHANGES = f"""
SELECT {READING_KEY},
    CASE WHEN o.run_id IS NULL THEN 'INSERT' WHEN n.run_id IS NULL THEN 'DELETE'
         ELSE 'UPDATE' END AS change_type,
    o.signal_strength AS old_signal_strength, n.signal_strength AS new_signal_strength,
    o.data_volume_mb AS old_data_volume_mb, n.data_volume_mb AS new_data_volume_mb
FROM {silver(f"(FROM bronze_readings WHERE run_id <> {_NEWEST_RUN})")} o
FULL JOIN {SILVER} n USING ({READING_KEY})
WHERE o.signal_strength IS DISTINCT FROM n.signal_strength
    OR o.data_volume_mb IS DISTINCT FROM n.data_volume_mb"""

FAILED_RUN_ROLLBACK = f"""
SELECT {READING_KEY},
    CASE WHEN o.run_id IS NULL THEN 'RESTORED' WHEN n.run_id IS NULL THEN 'REMOVED'
         ELSE 'REVERTED' END AS effect,
    o.run_id AS old_run_id, n.run_id AS new_run_id,
    o.data_volume_mb AS old_data_volume_mb, n.data_volume_mb AS new_data_volume_mb
FROM {SILVER} o
FULL JOIN {silver(f"(FROM bronze_readings WHERE run_id NOT IN {_FAILED_RUNS})")} n
    USING ({READING_KEY})
WHERE o.run_id IS DISTINCT FROM n.run_id"""

QUARANTINE_PUBLISH = f"""
SELECT run_id, ingestion_date, tower_id, region, epoch_seconds, signal_strength, data_volume_mb,
    corrupt_record, quality_errors
FROM {VALIDATED_ROWS} WHERE quality_errors <> ''"""

QUARANTINE_REPLAY = f"""
SELECT run_id, {READING_KEY}, event_date, signal_strength, data_volume_mb,
    row_number() OVER ({LATEST_VERSION_WINDOW}) = 1 AS published
FROM {validated_rows_sql(low=-150, high=-10)}
QUALIFY quality_errors = '' AND signal_strength NOT BETWEEN -140 AND -20"""

GOLD_REBUILD = f"""
SELECT 'hourly' AS grain, region, event_hour_utc AS period_start, {GOLD_MEASURES}
FROM {SILVER} GROUP BY ALL
UNION ALL
SELECT 'daily', region, event_date::TIMESTAMP, {GOLD_MEASURES} FROM {SILVER} GROUP BY ALL"""

GOLD_HOURLY_PUBLISH = f"SELECT * FROM {hourly_gold_sql(SILVER)} WHERE {_IS_AFFECTED}"

GOLD_DAILY_PUBLISH = f"SELECT * FROM {daily_gold_sql(SILVER)} WHERE {_IS_AFFECTED}"

GOLD_REPAIR = f"""
WITH damage AS (
    SELECT 'hourly' AS grain, event_hour_utc::DATE AS event_date, reasons FROM {HOURLY_MISMATCHES}
    UNION ALL SELECT 'daily', event_date, reasons FROM {DAILY_MISMATCHES}
), stored AS (
    SELECT 'hourly' AS grain, event_date FROM hourly_archive
    UNION ALL SELECT 'daily', event_date FROM daily_archive
)
SELECT d.*, coalesce(stored_rows, 0) AS rows_before,
    rows_before + groups_added - groups_removed AS rows_after
FROM (
    SELECT grain, event_date,
        count(*) FILTER (reasons = 'missing_in_gold') AS groups_added,
        count(*) FILTER (reasons = 'missing_in_silver') AS groups_removed,
        count(*) FILTER (reasons NOT LIKE 'missing%') AS groups_corrected
    FROM damage GROUP BY ALL
) d
LEFT JOIN (SELECT *, count(*) AS stored_rows FROM stored GROUP BY ALL) USING (grain, event_date)"""

_KNOWN_THEN = "(FROM bronze_readings WHERE processed_timestamp_utc <= TIMESTAMP '2024-10-28 12:00')"
GOLD_AS_OF = f"SELECT * FROM {daily_gold_sql(silver(_KNOWN_THEN))}"

GOLD_DAILY_LOCAL_TIME = f"""
SELECT region, if(year(local_time) <= 9999, local_time::DATE, NULL) AS local_date,
    {GOLD_MEASURES}, count(DISTINCT event_hour_utc) AS hours_with_data
FROM (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', event_timestamp_utc)) AS local_time
    FROM {SILVER}
) GROUP BY ALL"""

EVENTS_FEED_ROLLUP = """
SELECT event_type, ts::DATE AS event_date, sum(value) AS total_value, avg(value) AS average_value,
    count(*) AS record_count, count(DISTINCT user_id) AS distinct_user_count
FROM (
    SELECT trim(event_type, ' ') AS event_type, user_id, ts, value FROM events
    QUALIFY count(*) OVER (PARTITION BY trim(event_type, ' '), user_id, ts) = 1
)
WHERE event_type <> '' AND user_id IS NOT NULL AND ts IS NOT NULL AND value >= 0
GROUP BY ALL"""

BRONZE_PARTITION_CONTENTS = """
SELECT ingestion_date, run_id, count(*) AS row_count, count(corrupt_record) AS corrupt_rows,
    min(epoch_seconds) AS first_epoch, max(epoch_seconds) AS last_epoch
FROM bronze_readings GROUP BY ALL"""


def _daily_log_counts_sql(log_table: str, time: str) -> str:
    return f"""
SELECT '{log_table}' AS log_name, {time}::DATE AS log_date, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT (feed_id, run_id)) AS run_count
FROM (SELECT *, count(*) AS copies FROM {log_table} GROUP BY ALL) GROUP BY ALL"""


LOG_COMPACTION = f"""{_daily_log_counts_sql("run_log", "completed_timestamp_utc")}
UNION ALL {_daily_log_counts_sql("quality_log", "check_timestamp_utc")}
UNION ALL {_daily_log_counts_sql("manifest_events", "event_timestamp_utc")}"""

DATASET_PREVIEW = """
SELECT row_number() OVER (ORDER BY event_timestamp_utc, region, tower_id)::INT AS row_position,
    event_timestamp_utc, region, tower_id, signal_strength, data_volume_mb,
    count(*) OVER () AS total_rows
FROM silver_archive QUALIFY row_position <= 20"""
