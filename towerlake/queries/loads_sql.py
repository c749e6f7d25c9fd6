"""Reference SQL for the expected results of the load queries."""

from towerlake.queries.common_sql import (
    GOLD_METRICS,
    HEADER,
    daily_gold_sql,
    hourly_gold_sql,
    validated_rows_sql,
    parsed_lines_sql,
    scores_sql,
    silver,
)

_LINES = """(
    SELECT line_text, place, run_id, processing_date AS file_date, true AS file_name_valid,
        arrived_at AS processed_timestamp_utc, arrived_at::DATE AS ingestion_date
    FROM submitted_lines JOIN files USING (delivery_id) WHERE problem IS NULL
)"""

# Validate each attempt of a run separately, so rows are not flagged as duplicates across attempts.
_EACH_FILE = "(SELECT * REPLACE (place AS run_id) FROM delivered)"

_OUTCOMES = f"""
contents AS (
    SELECT d.*, coalesce(header_line || chr(10) || coalesce((
        SELECT string_agg(line_text || chr(10), '' ORDER BY line_id)
        FROM submitted_lines l WHERE l.delivery_id = d.delivery_id), ''), '') AS content
    FROM submitted d
), files AS MATERIALIZED (
    SELECT * EXCLUDE (content), strlen(content) AS size_bytes, sha256(content) AS source_sha256,
        row_number() OVER (ORDER BY arrived_at, delivery_id) AS place,
        CASE WHEN file_name <> 'readings_' || strftime(processing_date, '%Y%m%d') || '.csv'
                THEN 'BAD_NAME'
             WHEN header_line IS NULL THEN 'EMPTY'
             WHEN header_line <> {HEADER} THEN 'BAD_HEADER' END AS problem
    FROM contents
), delivered AS MATERIALIZED {parsed_lines_sql(_LINES)},
verdicts AS MATERIALIZED {validated_rows_sql(_EACH_FILE)},
screened AS (
    SELECT files.*, count(v.place) AS input_rows,
        count(*) FILTER (quality_errors <> '') AS invalid_rows
    FROM files LEFT JOIN verdicts v ON v.place = files.place GROUP BY ALL
), recognised AS (
    SELECT s.*, arg_min(e.run_id, e.place) AS original_run_id
    FROM screened s LEFT JOIN screened e ON s.problem IS NULL AND e.place < s.place
        AND e.source_sha256 = s.source_sha256 AND e.invalid_rows * 100 < e.input_rows
    GROUP BY ALL
), outcomes AS MATERIALIZED (
    SELECT *,
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN original_run_id IS NOT NULL THEN 'SKIPPED'
             WHEN input_rows = 0 THEN 'NO_ROWS'
             WHEN invalid_rows * 100 >= input_rows THEN 'GATE_FAILED'
             ELSE 'SUCCESS' END AS outcome
    FROM recognised
)"""


def _submission_ctes_sql(deliveries: str, lines_table: str = "delivery_lines") -> str:
    return f"WITH submitted AS (FROM {deliveries}), submitted_lines AS (FROM {lines_table}), {_OUTCOMES}"


_DELIVERIES = _submission_ctes_sql("deliveries")


def _bronze_with_deliveries_sql(deliveries: str) -> str:
    """Build SQL that unions archived Bronze (``place`` 0) with rows from matching deliveries.

    ``deliveries`` is a SQL predicate on the ``outcomes`` CTE.
    """
    return f"""(
    SELECT *, 0 AS place FROM bronze_readings
    UNION ALL BY NAME
    SELECT * FROM delivered WHERE place IN (SELECT place FROM outcomes WHERE {deliveries})
)"""


_IS_NEXT = "place = (SELECT min(place) FROM files WHERE problem IS NULL)"
_NEXT_PASSES = f"{_IS_NEXT} AND outcome = 'SUCCESS'"
_AFTER_NEXT_LOAD = f"""{_DELIVERIES},
loaded AS MATERIALIZED {silver(_bronze_with_deliveries_sql(_NEXT_PASSES))},
affected AS (
    SELECT DISTINCT event_date FROM verdicts
    WHERE event_date IS NOT NULL AND place IN (SELECT place FROM outcomes WHERE {_NEXT_PASSES})
)"""

DELIVERED_ROWS = f"""{_DELIVERIES}
SELECT tower_id, region, epoch_seconds, signal_strength, data_volume_mb, corrupt_record, run_id,
    file_date, processed_timestamp_utc, ingestion_date
FROM delivered"""

DAILY_LOAD = f"""{_AFTER_NEXT_LOAD}
SELECT * EXCLUDE (event_date), event_date IN (FROM affected) AS rebuilt
FROM {hourly_gold_sql("loaded")}"""

LOAD_RESTART = f"{_AFTER_NEXT_LOAD} SELECT * FROM {daily_gold_sql('loaded')}"

STAGED_LOAD = f"""{_AFTER_NEXT_LOAD},
rebuilt AS (SELECT * FROM loaded WHERE event_date IN (FROM affected)),
later_steps (step, stage, row_count) AS (VALUES
    (2, 'silver', (SELECT count(*) FROM rebuilt)),
    (3, 'gold-hourly', (SELECT count(*) FROM {hourly_gold_sql("rebuilt")})),
    (4, 'gold-daily', (SELECT count(*) FROM {daily_gold_sql("rebuilt")})),
    (5, 'monitoring', (SELECT count(*) FROM {hourly_gold_sql("rebuilt")}))
)
SELECT 1 AS step, 'bronze' AS stage, 'SUCCESS' AS status, input_rows AS row_count,
    NULL::VARCHAR AS affected_dates
FROM outcomes WHERE {_IS_NEXT}
UNION ALL
SELECT step, stage, if(failed, 'FAILED', 'SUCCESS'), if(failed, NULL, row_count),
    if(failed, NULL, (SELECT string_agg(event_date, ',' ORDER BY event_date) FROM affected))
FROM (
    SELECT *, step = 5 AND EXISTS (FROM rebuilt WHERE NOT isfinite(data_volume_mb)) AS failed
    FROM later_steps WHERE EXISTS (FROM outcomes WHERE {_NEXT_PASSES})
)
UNION ALL
SELECT 2, 'silver', 'FAILED', NULL, NULL FROM outcomes WHERE {_IS_NEXT} AND outcome <> 'SUCCESS'
UNION ALL
SELECT 6, 'silver', 'FAILED', NULL, NULL"""

DELIVERY_OUTCOMES = f"""{_DELIVERIES}
SELECT delivery_id, outcome, size_bytes, source_sha256, original_run_id,
    CASE WHEN problem IS NULL AND outcome <> 'SKIPPED' THEN input_rows END AS input_rows,
    CASE WHEN problem IS NULL AND outcome <> 'SKIPPED' THEN invalid_rows END AS invalid_rows
FROM outcomes"""

_ON_REBUILT_DATE = "event_date - DATE '1970-01-01' = floor(epoch_seconds / 86400)"

# Each date reflects Bronze as of the latest successful attempt of any run that ever had rows on it.
_AFTER_ALL_LOADS = f"""
received AS MATERIALIZED {_bronze_with_deliveries_sql("outcome IN ('SUCCESS', 'GATE_FAILED')")},
rebuilds AS (
    SELECT event_date, max(o.place) AS last_place, arg_max(run_id, o.place) AS last_run_id
    FROM {validated_rows_sql("received")} r JOIN outcomes o USING (run_id)
    WHERE outcome = 'SUCCESS' AND r.place <= o.place GROUP BY ALL
), visible AS (
    SELECT b.* FROM received b LEFT JOIN rebuilds ON {_ON_REBUILT_DATE}
    WHERE place <= coalesce(last_place, 0) AND NOT EXISTS (
        FROM outcomes retry WHERE retry.run_id = b.run_id AND outcome IN ('SUCCESS', 'GATE_FAILED')
            AND retry.place > b.place AND retry.place <= last_place
    )
), published AS MATERIALIZED {silver("visible")}"""

DELIVERY_BACKFILL = f"""{_DELIVERIES}, {_AFTER_ALL_LOADS}
SELECT gold.*, last_run_id
FROM {daily_gold_sql("published")} gold LEFT JOIN rebuilds USING (event_date)"""

MENDED_FILE_RETRY = f"""{_submission_ctes_sql("redeliveries", "redelivery_lines")}, {_AFTER_ALL_LOADS}
SELECT region, event_date, record_count AS silver_rows, hours AS hourly_rows, hours AS score_rows,
    gold.* EXCLUDE (region, event_date), last_run_id
FROM {daily_gold_sql("published")} gold
JOIN (
    SELECT region, event_date, count(DISTINCT event_hour_utc) AS hours FROM published GROUP BY ALL
) USING (region, event_date)
LEFT JOIN rebuilds USING (event_date)"""

_CORRECTIONS = (
    "deliveries WHERE processing_date IN (SELECT file_date FROM bronze_readings)"
)
_COMPARED = [
    "baseline_count",
    *(f"{metric}_{stat}" for metric in GOLD_METRICS for stat in ("median", "mad")),
]
_SHOWN = (
    "baseline_count",
    "volume_median",
    "signal_median",
    "anomaly_reasons",
    "anomaly_status",
)
_MOVED = " OR ".join(
    f"if(isfinite(o.{c}) AND isfinite(n.{c}), abs(o.{c} - n.{c}) > 1e-6,"
    f" o.{c} IS DISTINCT FROM n.{c})"
    for c in _COMPARED
)

STALE_ANOMALY_SCORES = f"""{_submission_ctes_sql(_CORRECTIONS)}, {_AFTER_ALL_LOADS}
SELECT region, event_hour_utc, {", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in _SHOWN)}
FROM {scores_sql(hourly_gold_sql(silver()))} o
JOIN {scores_sql(hourly_gold_sql("published"))} n USING (region, event_hour_utc)
WHERE {_MOVED}"""

LANDING_STAGE = f"""{_submission_ctes_sql("deliveries WHERE arrived_at <= TIMESTAMP '2024-11-10 06:00:00'")}
SELECT processing_date, delivery_id, coalesce(problem, 'ACCEPTED') AS outcome,
    if(problem = 'BAD_NAME', NULL, size_bytes) AS size_bytes,
    if(problem = 'BAD_NAME', NULL, date_trunc('second', arrived_at)) AS modified_at
FROM files
UNION ALL
SELECT owed, NULL, 'MISSING', NULL, NULL
FROM (SELECT DATE '2024-11-04' + unnest(range(5))::INT AS owed)
WHERE NOT EXISTS (
    FROM files WHERE processing_date = owed AND problem IS DISTINCT FROM 'BAD_NAME'
        AND arrived_at <= owed + INTERVAL 32 HOURS
)"""

CONCURRENT_PUBLISH = f"""{_DELIVERIES}
SELECT * FROM {daily_gold_sql(silver(_bronze_with_deliveries_sql("outcome = 'SUCCESS'")))}"""
