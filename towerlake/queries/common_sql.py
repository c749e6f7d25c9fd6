"""Shared SQL fragments (DuckDB dialect) for the reference queries used in tests.

Each definition is written as directly as possible, using windows and self-joins that the
Spark jobs avoid, so that the two implementations stay independent.
"""

GOLD_MEASURES = """
    sum(data_volume_mb) AS total_data_volume_mb,
    avg(signal_strength) AS average_signal_strength,
    count(*) AS record_count,
    count(DISTINCT tower_id) AS distinct_tower_count"""

READING_KEY = "region, tower_id, epoch_seconds"
LATEST_VERSION_WINDOW = (
    f"PARTITION BY {READING_KEY} ORDER BY processed_timestamp_utc DESC, run_id DESC"
)
HEADER = "'tower_id,region,timestamp,signal_strength,data_volume_mb'"
_DECIMAL_PATTERN = "'^([-+.0-9eE]+|NaN|Inf|-Inf)$'"


def validated_rows_sql(
    bronze_table: str = "bronze_readings",
    low: int = -140,
    high: int = -20,
    duplicates: bool = True,
) -> str:
    """Build SQL that adds event time and data quality columns to Bronze rows."""
    return f"""(
    SELECT *,
        CASE WHEN quality_errors <> '' THEN 'INVALID'
             WHEN quality_warnings <> '' THEN 'VALID_WITH_WARNING'
             ELSE 'VALID' END AS quality_status
    FROM (
        SELECT *,
            event_timestamp_utc::DATE AS event_date,
            date_trunc('hour', event_timestamp_utc) AS event_hour_utc,
            concat_ws(',',
                CASE WHEN NOT file_name_valid THEN 'invalid_file_name' END,
                CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt_csv_record' END,
                CASE WHEN tower_id IS NULL THEN 'tower_id_null' END,
                CASE WHEN tower_id <= 0 THEN 'tower_id_non_positive' END,
                CASE WHEN coalesce(region, '') = '' THEN 'region_null_or_blank' END,
                CASE WHEN epoch_seconds IS NULL THEN 'timestamp_null' END,
                CASE WHEN event_timestamp_utc IS NULL THEN 'timestamp_unparseable' END,
                CASE WHEN signal_strength IS NULL THEN 'signal_strength_null' END,
                CASE WHEN signal_strength NOT BETWEEN {low} AND {high} OR isnan(signal_strength)
                     THEN 'signal_strength_out_of_range' END,
                CASE WHEN data_volume_mb IS NULL THEN 'data_volume_mb_null' END,
                CASE WHEN data_volume_mb < 0 THEN 'data_volume_mb_negative' END,
                CASE WHEN {duplicates} AND count(*) OVER (PARTITION BY run_id, {READING_KEY}) > 1
                     THEN 'duplicate_business_key' END
            ) AS quality_errors,
            CASE WHEN event_timestamp_utc::DATE <> file_date
                 THEN 'event_date_differs_from_filename_date' ELSE '' END AS quality_warnings
        FROM (
            SELECT * REPLACE (trim(region, ' ') AS region),
                CASE WHEN epoch_seconds BETWEEN -62135596800 AND 253402300799
                     THEN make_timestamp(epoch_seconds * 1000000) END AS event_timestamp_utc
            FROM {bronze_table}
        )
    )
)"""


def silver(
    bronze_table: str = "bronze_readings", low: int = -140, high: int = -20
) -> str:
    """Build SQL that selects the latest record per business key, keeping it only if valid."""
    return f"""(
    SELECT * FROM {validated_rows_sql(bronze_table, low, high)}
    QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW}) = 1 AND quality_errors = ''
)"""


def hourly_gold_sql(readings_table: str) -> str:
    return f"""(
    SELECT region, event_hour_utc, event_date, {GOLD_MEASURES} FROM {readings_table} GROUP BY ALL
)"""


def daily_gold_sql(readings_table: str) -> str:
    return f"(SELECT region, event_date, {GOLD_MEASURES} FROM {readings_table} GROUP BY ALL)"


def parsed_lines_sql(lines_table: str) -> str:
    """Build SQL that parses each non-blank CSV ``line_text`` into typed columns."""
    return f"""(
    SELECT * EXCLUDE (fields),
        CASE WHEN len(fields) <> 5
               OR (fields[1] IS NOT NULL AND tower_id IS NULL)
               OR (fields[3] IS NOT NULL AND epoch_seconds IS NULL)
               OR (fields[4] IS NOT NULL AND signal_strength IS NULL)
               OR (fields[5] IS NOT NULL AND data_volume_mb IS NULL)
             THEN line_text END AS corrupt_record,
        CASE WHEN len(fields) < 5 THEN 'too_few_fields'
             WHEN len(fields) > 5 THEN 'too_many_fields'
             WHEN fields[1] IS NOT NULL AND tower_id IS NULL THEN 'bad_tower_id'
             WHEN fields[3] IS NOT NULL AND epoch_seconds IS NULL THEN 'bad_timestamp'
             WHEN fields[4] IS NOT NULL AND signal_strength IS NULL THEN 'bad_signal_strength'
             WHEN fields[5] IS NOT NULL AND data_volume_mb IS NULL THEN 'bad_data_volume_mb'
        END AS cause
    FROM (
        SELECT *,
            try_cast(regexp_extract(fields[1], '^[-+]?[0-9]+$') AS BIGINT) AS tower_id,
            fields[2] AS region,
            try_cast(regexp_extract(fields[3], '^[-+]?[0-9]+$') AS BIGINT) AS epoch_seconds,
            try_cast(regexp_extract(fields[4], {_DECIMAL_PATTERN}) AS DOUBLE) AS signal_strength,
            try_cast(regexp_extract(fields[5], {_DECIMAL_PATTERN}) AS DOUBLE) AS data_volume_mb
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                lambda field: nullif(trim(field, '"'), '')
            ) AS fields
            FROM {lines_table} WHERE trim(line_text, ' ') <> ''
        )
    )
)"""


GOLD_METRICS = {
    "volume": "total_data_volume_mb",
    "signal": "average_signal_strength",
    "records": "record_count",
    "towers": "distinct_tower_count",
}
_ANOMALY_REASON_EXPRESSIONS = {
    "volume": "CASE WHEN abs(volume_robust_z) >= 6 THEN 'data_volume_deviation' END",
    "signal": "CASE WHEN signal_robust_z <= -6 THEN 'signal_strength_degradation' END",
    "records": "CASE WHEN records_robust_z <= -6 THEN 'record_count_drop' END",
    "towers": "CASE WHEN towers_robust_z <= -6 THEN 'active_tower_drop' END",
}


def baseline_aggregates_sql(metrics: dict[str, str]) -> str:
    """Build the count, median and MAD aggregates over historical rows aliased as ``past``."""
    median_index = "[(count(past.event_date) + 1) // 2]"
    aggregates = (f"""list_sort(list(past.{column})){median_index} AS {name}_median,
        list_sort(list_transform(
            list(past.{column}), lambda x: abs(x - list_sort(list(past.{column})){median_index})
        )){median_index} AS {name}_mad""" for name, column in metrics.items())
    return (
        f"nullif(count(past.event_date), 0) AS baseline_count, {', '.join(aggregates)}"
    )


def history_join_condition_sql(entity_keys: tuple[str, ...] = ("region",)) -> str:
    """Build the join condition between a row (``now``) and its baseline history (``past``)."""
    return f"""{" AND ".join(f"past.{key} = now.{key}" for key in entity_keys)}
        AND hour(past.event_hour_utc) = hour(now.event_hour_utc)
        AND past.event_date BETWEEN now.event_date - 28 AND now.event_date - 1"""


def scores_sql(
    hourly_table: str = "hourly_archive",
    entity_keys: tuple[str, ...] = ("region",),
    metrics: dict[str, str] = GOLD_METRICS,
) -> str:
    """Build SQL that adds baselines, robust z-scores, anomaly reasons and status to hourly rows."""
    z_scores = (
        f"""CASE WHEN {name}_mad > 0
                THEN 0.6745::DOUBLE * ({column} - {name}_median) / {name}_mad
            WHEN abs({column} - {name}_median) <= 1e-9 THEN 0
            WHEN {column} - {name}_median > 0 THEN 1e12 ELSE -1e12 END AS {name}_robust_z"""
        for name, column in metrics.items()
    )
    return f"""(
    WITH scored_hours AS MATERIALIZED (SELECT * FROM {hourly_table})
    SELECT *, {", ".join(z_scores)},
        concat_ws(',', {", ".join(_ANOMALY_REASON_EXPRESSIONS[name] for name in metrics)}) AS anomaly_reasons,
        CASE WHEN coalesce(baseline_count, 0) < 7 THEN 'INSUFFICIENT_HISTORY'
             WHEN anomaly_reasons <> '' THEN 'ANOMALY' ELSE 'PASS' END AS anomaly_status
    FROM (
        SELECT now.*, {baseline_aggregates_sql(metrics)}
        FROM scored_hours now LEFT JOIN scored_hours past ON {history_join_condition_sql(entity_keys)}
        GROUP BY ALL
    )
)"""


def mismatches_sql(gold_table: str, period_column: str) -> str:
    """Build SQL that reconciles archived Gold against Silver and selects the mismatched groups."""
    return f"""(
    SELECT * FROM (
        SELECT region, {period_column},
            CASE WHEN g.record_count IS NULL THEN 'missing_in_gold'
                 WHEN s.record_count IS NULL THEN 'missing_in_silver'
                 ELSE concat_ws(',',
                    CASE WHEN abs(s.total_data_volume_mb - g.total_data_volume_mb) > 1e-6
                         THEN 'volume' END,
                    CASE WHEN abs(s.average_signal_strength - g.average_signal_strength) > 1e-6
                         THEN 'signal' END,
                    CASE WHEN s.record_count <> g.record_count THEN 'records' END,
                    CASE WHEN s.distinct_tower_count <> g.distinct_tower_count THEN 'towers' END)
            END AS reasons,
            s.total_data_volume_mb AS silver_volume, g.total_data_volume_mb AS gold_volume,
            s.average_signal_strength AS silver_signal, g.average_signal_strength AS gold_signal,
            s.record_count AS silver_records, g.record_count AS gold_records,
            s.distinct_tower_count AS silver_towers, g.distinct_tower_count AS gold_towers
        FROM (SELECT region, {period_column}, {GOLD_MEASURES} FROM silver_archive GROUP BY ALL) s
        FULL JOIN (
            SELECT * FROM {gold_table} WHERE event_date IN (SELECT event_date FROM silver_archive)
        ) g USING (region, {period_column})
    ) WHERE reasons <> ''
)"""


VALIDATED_ROWS = validated_rows_sql()
SILVER = silver()
SCORES = scores_sql()
HOURLY_MISMATCHES = mismatches_sql("hourly_archive", "event_hour_utc")
DAILY_MISMATCHES = mismatches_sql("daily_archive", "event_date")
