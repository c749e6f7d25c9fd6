"""Plain SQL equivalents of the monitoring queries."""

from datetime import date, timedelta

from towerlake.queries.common_sql import (
    DAILY_MISMATCHES,
    GOLD_METRICS,
    HOURLY_MISMATCHES,
    SCORES,
    SILVER,
    baseline_aggregates_sql,
    hourly_gold_sql,
    history_join_condition_sql,
    scores_sql,
)

RECONCILE_HOURLY = f"SELECT * FROM {HOURLY_MISMATCHES}"

RECONCILE_DAILY = f"SELECT * FROM {DAILY_MISMATCHES}"

RECONCILE_HOURLY_TO_DAILY = """
SELECT * FROM (
    SELECT region, event_date,
        CASE WHEN record_count IS NULL THEN 'missing_in_daily'
             WHEN hourly_records IS NULL THEN 'missing_in_hourly'
             ELSE concat_ws(',',
                CASE WHEN abs(hourly_volume - total_data_volume_mb) > 1e-6 THEN 'volume' END,
                CASE WHEN abs(hourly_signal - average_signal_strength) > 1e-6 THEN 'signal' END,
                CASE WHEN hourly_records <> record_count THEN 'records' END,
                CASE WHEN distinct_tower_count NOT BETWEEN fewest AND most THEN 'towers' END)
        END AS reasons,
        hourly_volume, total_data_volume_mb AS daily_volume,
        hourly_records, record_count AS daily_records
    FROM (
        SELECT region, event_date, sum(total_data_volume_mb) AS hourly_volume,
            sum(average_signal_strength * record_count) / nullif(sum(record_count), 0)
                AS hourly_signal,
            sum(record_count)::BIGINT AS hourly_records,
            max(distinct_tower_count) AS fewest, sum(distinct_tower_count) AS most
        FROM hourly_archive GROUP BY ALL
    ) FULL JOIN daily_archive USING (region, event_date)
) WHERE reasons <> ''"""

_SCORE_COUNTS = """count(*) AS evaluated_rows,
    count(*) FILTER (anomaly_status <> 'INSUFFICIENT_HISTORY') AS baseline_eligible_rows,
    count(*) FILTER (anomaly_status = 'ANOMALY') AS anomaly_rows"""
_ANOMALY_STATUS = """CASE WHEN baseline_eligible_rows = 0 THEN 'INSUFFICIENT_HISTORY'
    WHEN anomaly_rows > 0 THEN 'WARN' ELSE 'PASS' END"""
_SEVERITY = (
    "CASE status WHEN 'FAIL' THEN 'ERROR' WHEN 'WARN' THEN 'WARNING' ELSE 'INFO' END"
)
_ANOMALIES = f"(FROM {SCORES} WHERE anomaly_status = 'ANOMALY')"
_SILVER_DATES = "(SELECT event_date FROM silver_archive)"

MONITORING_CHECKS = f"""
SELECT check_name,
    CASE WHEN mismatched_groups > 0 THEN 'FAIL' WHEN mismatched_groups = 0 THEN 'PASS'
         ELSE {_ANOMALY_STATUS} END AS status,
    {_SEVERITY} AS severity, mismatched_groups, evaluated_rows, baseline_eligible_rows, anomaly_rows
FROM (
    SELECT 'silver_gold_hourly_reconciliation' AS check_name, count(*) AS mismatched_groups
    FROM {HOURLY_MISMATCHES}
    UNION ALL
    SELECT 'silver_gold_daily_reconciliation', count(*) FROM {DAILY_MISMATCHES}
    UNION ALL BY NAME
    SELECT 'historical_anomaly_detection' AS check_name, {_SCORE_COUNTS}
    FROM {SCORES} WHERE event_date IN {_SILVER_DATES}
)"""

HOURLY_ANOMALY_SCORES = f"""
SELECT region, event_hour_utc, baseline_count, COLUMNS('_(median|mad)$'), COLUMNS('_robust_z$'),
    anomaly_reasons, anomaly_status
FROM {SCORES}"""

BRONZE_TO_ANOMALIES = f"""
SELECT region, event_hour_utc, {", ".join(GOLD_METRICS.values())}, baseline_count,
    anomaly_reasons, anomaly_status
FROM {scores_sql(hourly_gold_sql(SILVER))}"""

NEXT_DAY_BASELINE = f"""
SELECT region, hour_of_day_utc, baseline_date, baseline_count, baseline_count >= 7 AS eligible,
    COLUMNS('_(median|mad)$'),
    volume_median - 6 * volume_mad / 0.6745 AS volume_low,
    volume_median + 6 * volume_mad / 0.6745 AS volume_high,
    signal_median - 6 * signal_mad / 0.6745 AS signal_low
FROM (
    SELECT region, hour(event_hour_utc)::INT AS hour_of_day_utc, baseline_date,
        {baseline_aggregates_sql(GOLD_METRICS)}
    FROM (SELECT *, max(event_date) OVER () + 1 AS baseline_date FROM hourly_archive) past
    WHERE event_date >= baseline_date - 28 GROUP BY ALL
)"""

ANOMALY_DAILY_SUMMARY = f"""
SELECT event_date, {_SCORE_COUNTS},
    count(DISTINCT region) FILTER (anomaly_status = 'ANOMALY') AS regions_affected,
    count(*) FILTER (anomaly_status = 'ANOMALY' AND anomaly_reasons LIKE '%volume%') AS volume_rows,
    count(*) FILTER (anomaly_status = 'ANOMALY' AND anomaly_reasons LIKE '%signal%') AS signal_rows,
    count(*) FILTER (anomaly_status = 'ANOMALY' AND anomaly_reasons LIKE '%count%') AS records_rows,
    count(*) FILTER (anomaly_status = 'ANOMALY' AND anomaly_reasons LIKE '%tower%') AS towers_rows,
    {_ANOMALY_STATUS} AS status, {_SEVERITY} AS severity
FROM {SCORES} GROUP BY event_date"""

ANOMALY_EPISODES = f"""
SELECT region, min(event_hour_utc) AS first_hour, max(event_hour_utc) AS last_hour,
    count(*) AS hour_count,
    array_to_string(list_filter(
        ['data_volume_deviation', 'signal_strength_degradation', 'record_count_drop',
         'active_tower_drop'],
        lambda reason: contains(string_agg(anomaly_reasons), reason)
    ), ',') AS reasons,
    sum(total_data_volume_mb) AS actual_volume_mb, sum(volume_median) AS expected_volume_mb
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY region ORDER BY event_hour_utc) AS episode
    FROM (
        SELECT *, event_hour_utc - INTERVAL 1 HOUR IS DISTINCT FROM
            lag(event_hour_utc) OVER (PARTITION BY region ORDER BY event_hour_utc) AS opens
        FROM {_ANOMALIES}
    )
) GROUP BY region, episode"""

ANOMALY_TOWER_DRILLDOWN = f"""
SELECT region, event_hour_utc, row_number() OVER (
        PARTITION BY region, event_hour_utc
        ORDER BY round(abs(volume_mb - previous_volume_mb), 3) DESC, tower_id
    )::INT AS tower_rank,
    tower_id, volume_mb, previous_volume_mb, silent
FROM (
    SELECT a.region, a.event_hour_utc, tower_id,
        coalesce(sum(data_volume_mb) FILTER (s.event_hour_utc = a.event_hour_utc), 0) AS volume_mb,
        coalesce(sum(data_volume_mb) FILTER (s.event_hour_utc < a.event_hour_utc), 0)
            AS previous_volume_mb,
        max(s.event_hour_utc) < max(a.event_hour_utc) AS silent
    FROM {_ANOMALIES} a JOIN silver_archive s ON s.region = a.region
        AND s.event_hour_utc IN (a.event_hour_utc, a.event_hour_utc - INTERVAL 24 HOURS)
    WHERE a.event_date IN {_SILVER_DATES} AND a.event_date - 1 IN {_SILVER_DATES}
    GROUP BY ALL
) QUALIFY tower_rank <= 3"""

_TOWER_HOURS = """(
    SELECT region, tower_id, event_hour_utc, event_date,
        sum(data_volume_mb) AS volume_mb, avg(signal_strength) AS signal_strength
    FROM silver_archive GROUP BY ALL
)"""
_TOWER_METRICS = {"volume": "volume_mb", "signal": "signal_strength"}

TOWER_ANOMALIES = f"""
SELECT region, tower_id, event_hour_utc, volume_mb, signal_strength, baseline_count,
    volume_median, signal_median, anomaly_reasons
FROM {scores_sql(_TOWER_HOURS, ("region", "tower_id"), _TOWER_METRICS)}
WHERE anomaly_status = 'ANOMALY'"""

MISSING_REGION_HOURS = f"""
WITH absent AS (
    SELECT region, unnest(generate_series(
        min(event_hour_utc), (SELECT max(event_hour_utc) FROM hourly_archive), INTERVAL 1 HOUR
    )) AS event_hour_utc
    FROM hourly_archive GROUP BY region
    EXCEPT SELECT region, event_hour_utc FROM hourly_archive
)
SELECT region, event_hour_utc, baseline_count,
    volume_median AS expected_volume_mb, towers_median AS expected_towers
FROM (
    SELECT now.*, {baseline_aggregates_sql(GOLD_METRICS)}
    FROM (SELECT *, event_hour_utc::DATE AS event_date FROM absent) now
    JOIN hourly_archive past ON {history_join_condition_sql()} GROUP BY ALL
) WHERE baseline_count >= 7"""

COVERED_HOURS = """(
    SELECT h.region, event_hour_utc,
        CASE WHEN bool_or(ticket_kind = 'MAINTENANCE') THEN 'MAINTENANCE'
             WHEN count(t.ticket_id) > 0 THEN 'KNOWN_INCIDENT' ELSE 'UNEXPLAINED'
        END AS disposition,
        first(t.ticket_id ORDER BY ticket_kind <> 'MAINTENANCE', t.ticket_id) AS ticket_id,
        count(t.ticket_id) AS ticket_count
    FROM hourly_archive h LEFT JOIN (FROM service_tickets WHERE ended_at > started_at) t
        ON trim(t.region, ' ') = h.region
        AND started_at < event_hour_utc + INTERVAL 1 HOUR AND ended_at > event_hour_utc
    GROUP BY h.region, event_hour_utc
)"""

ANOMALY_TICKET_MATCH = f"""
SELECT * FROM {COVERED_HOURS} SEMI JOIN {_ANOMALIES} USING (region, event_hour_utc)"""

LABELLED_HOURS = f"""(
    SELECT *, disposition = 'KNOWN_INCIDENT' AS is_incident
    FROM {SCORES} JOIN {COVERED_HOURS} USING (region, event_hour_utc)
    WHERE baseline_count >= 7 AND disposition <> 'MAINTENANCE'
)"""

ANOMALY_THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT unnest([3, 4, 5, 6, 8, 10, 12]) AS threshold),
flags AS (
    SELECT threshold, is_incident, abs(volume_robust_z) >= threshold
        OR signal_robust_z <= -threshold OR records_robust_z <= -threshold
        OR towers_robust_z <= -threshold AS flagged
    FROM (
        SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold
        FROM {LABELLED_HOURS}
    )
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS best
FROM (
    SELECT threshold, count(*) FILTER (flagged AND is_incident) AS true_positives,
        count(*) FILTER (flagged AND NOT is_incident) AS false_positives,
        count(*) FILTER (NOT flagged AND is_incident) AS false_negatives,
        true_positives / greatest(true_positives + false_positives, 1) AS alert_precision,
        true_positives / greatest(true_positives + false_negatives, 1) AS alert_recall,
        2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
            AS f1
    FROM thresholds LEFT JOIN flags USING (threshold) GROUP BY threshold
)"""

_CELLS = ",\n    ".join(
    f"max(total_data_volume_mb) FILTER (event_date = DATE '{day}') AS d_{day:%Y%m%d}"
    for day in (date(2024, 9, 2) + timedelta(offset) for offset in range(42))
)
VOLUME_PIVOT = f"SELECT region, {_CELLS} FROM daily_archive GROUP BY region"
