"""SQL reference implementations of the data quality and audit queries."""

from towerlake.queries.common_sql import (
    VALIDATED_ROWS,
    LATEST_VERSION_WINDOW,
    READING_KEY,
    SILVER,
)

ROW_RULES = f"""
SELECT run_id, tower_id, region, epoch_seconds, signal_strength, data_volume_mb,
    event_timestamp_utc, event_date, quality_errors, quality_warnings, quality_status
FROM {VALIDATED_ROWS}"""

RUN_QUALITY_GATE = f"""
SELECT run_id, count(*) AS input_rows,
    count(*) FILTER (quality_errors <> '') AS invalid_rows,
    count(*) FILTER (quality_warnings <> '') AS warning_rows,
    count(*) FILTER (event_date <> file_date) AS date_mismatch_rows,
    invalid_rows / input_rows AS invalid_rate,
    CASE WHEN invalid_rate >= 0.01 THEN 'FAIL'
         WHEN invalid_rate >= 0.001 OR warning_rows > 0 THEN 'WARN' ELSE 'PASS' END AS status,
    CASE status WHEN 'FAIL' THEN 'ERROR' WHEN 'WARN' THEN 'WARNING' ELSE 'INFO' END AS severity
FROM {VALIDATED_ROWS} GROUP BY run_id"""

RULE_COUNTS = f"""
SELECT run_id, rule_name, if(rule_name LIKE 'event_date%', 'warning', 'error') AS level,
    count(*) FILTER (rule_name IN string_split(quality_errors, ',') OR quality_warnings = rule_name)
        AS failed_rows,
    failed_rows / count(*) AS failed_share,
    count(*) FILTER (quality_errors = rule_name) AS sole_reason_rows
FROM (
    SELECT run_id, quality_errors, quality_warnings, unnest([
        'invalid_file_name', 'corrupt_csv_record', 'tower_id_null', 'tower_id_non_positive',
        'region_null_or_blank', 'timestamp_null', 'timestamp_unparseable', 'signal_strength_null',
        'signal_strength_out_of_range', 'data_volume_mb_null', 'data_volume_mb_negative',
        'duplicate_business_key', 'event_date_differs_from_filename_date'
    ]) AS rule_name
    FROM {VALIDATED_ROWS}
) GROUP BY run_id, rule_name"""

IN_RUN_DUPLICATES = f"""
SELECT run_id, {READING_KEY}, count(*) AS copies,
    count(DISTINCT (signal_strength, data_volume_mb)) AS distinct_values,
    distinct_values > 1 AS conflicting
FROM {VALIDATED_ROWS} GROUP BY run_id, {READING_KEY} HAVING count(*) > 1"""

WORST_TOWERS = f"""
WITH tower_rows AS (FROM {VALIDATED_ROWS} WHERE region <> '' AND tower_id > 0),
reasons AS (
    SELECT region, tower_id, top_reason
    FROM (
        SELECT *, unnest(string_split(quality_errors, ',')) AS top_reason
        FROM tower_rows WHERE quality_errors <> ''
    )
    GROUP BY region, tower_id, top_reason
    QUALIFY row_number() OVER (PARTITION BY region, tower_id ORDER BY count(*) DESC, top_reason) = 1
)
SELECT row_number() OVER (ORDER BY invalid_rows DESC, region, tower_id)::INT AS tower_rank, *
FROM (
    SELECT region, tower_id, count(*) AS total_rows,
        count(*) FILTER (quality_errors <> '') AS invalid_rows
    FROM tower_rows GROUP BY ALL
) JOIN reasons USING (region, tower_id)
QUALIFY tower_rank <= 100"""

AFFECTED_DATES = f"""
WITH days AS (
    SELECT run_id, event_date, count(*) AS run_rows,
        (SELECT max(processed_timestamp_utc) FROM bronze_readings b WHERE b.run_id = j.run_id)
            AS loaded_at
    FROM {VALIDATED_ROWS} j WHERE event_date IS NOT NULL GROUP BY run_id, event_date
)
SELECT d.run_id, event_date, d.run_rows, sum(o.run_rows)::BIGINT AS history_rows,
    bool_or((o.loaded_at, o.run_id) < (d.loaded_at, d.run_id)) AS reopened
FROM days d JOIN days o USING (event_date) GROUP BY ALL"""

DATE_WARNING_ROWS = f"""
SELECT {READING_KEY}, run_id, file_date, event_date, (event_date - file_date)::INT AS day_offset
FROM {SILVER} WHERE event_date <> file_date"""

ROW_ACCOUNTING = f"""
SELECT j.run_id, count(*) AS bronze_rows,
    count(*) FILTER (j.quality_errors <> '') AS quarantined_rows,
    count(*) FILTER (j.quality_errors = '' AND s.run_id = j.run_id) AS published_rows,
    count(*) FILTER (j.quality_errors = '' AND s.run_id <> j.run_id) AS superseded_rows,
    count(*) FILTER (j.quality_errors = '' AND s.run_id IS NULL) AS withdrawn_rows
FROM {VALIDATED_ROWS} j LEFT JOIN {SILVER} s USING ({READING_KEY}) GROUP BY ALL"""

LATE_ARRIVAL_PROFILE = f"""
SELECT region, delay_days, count(*) AS readings,
    sum(count(*)) OVER (PARTITION BY region ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY region) AS cumulative_share
FROM (
    SELECT {READING_KEY}, (min(processed_timestamp_utc)::DATE - min(event_date))::INT AS delay_days
    FROM {VALIDATED_ROWS} WHERE quality_errors = '' GROUP BY ALL
) GROUP BY region, delay_days"""

READING_VERSIONS = f"""
SELECT {READING_KEY}, (row_number() OVER by_age)::INT AS version_number, run_id,
    processed_timestamp_utc AS valid_from, lead(processed_timestamp_utc) OVER by_age AS valid_to,
    is_valid, signal_strength, data_volume_mb
FROM (
    SELECT {READING_KEY}, run_id, processed_timestamp_utc,
        bool_and(quality_errors = '') AS is_valid,
        max(signal_strength) FILTER (quality_errors = '') AS signal_strength,
        max(data_volume_mb) FILTER (quality_errors = '') AS data_volume_mb
    FROM {VALIDATED_ROWS} WHERE region <> '' AND tower_id IS NOT NULL AND epoch_seconds IS NOT NULL
    GROUP BY ALL
)
WINDOW by_age AS (PARTITION BY {READING_KEY} ORDER BY processed_timestamp_utc, run_id)
QUALIFY count(*) OVER (PARTITION BY {READING_KEY}) > 1"""

WITHDRAWN_READINGS = f"""
SELECT {READING_KEY}, latest.run_id AS withdrawn_by, latest.quality_errors,
    good.run_id AS last_valid_run_id, good.signal_strength, good.data_volume_mb
FROM (FROM {VALIDATED_ROWS} QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW}, quality_errors) = 1) latest
JOIN (FROM {VALIDATED_ROWS} WHERE quality_errors = '' QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW}) = 1) good
    USING ({READING_KEY})
WHERE latest.quality_errors <> ''"""

GOLD_RESTATEMENTS = f"""
WITH dated AS MATERIALIZED (
    SELECT *, dense_rank() OVER (
        PARTITION BY region, event_date ORDER BY processed_timestamp_utc, run_id
    )::INT AS revision
    FROM {VALIDATED_ROWS} WHERE region <> '' AND event_date IS NOT NULL
), known_then AS (
    SELECT l.*, r.quality_errors, r.data_volume_mb
    FROM (
        SELECT DISTINCT region, event_date, revision, run_id, processed_timestamp_utc FROM dated
    ) l
    JOIN dated r ON r.region = l.region AND r.event_date = l.event_date AND r.revision <= l.revision
    QUALIFY row_number() OVER (
        PARTITION BY l.region, l.revision, r.tower_id, r.epoch_seconds ORDER BY r.revision DESC
    ) = 1
)
SELECT *, record_count - lag(record_count, 1, 0) OVER (
    PARTITION BY region, event_date ORDER BY revision
) AS record_change
FROM (
    SELECT region, event_date, revision, run_id, processed_timestamp_utc,
        count(*) FILTER (quality_errors = '') AS record_count,
        coalesce(sum(data_volume_mb) FILTER (quality_errors = ''), 0) AS total_data_volume_mb
    FROM known_then GROUP BY ALL
)"""

TOWER_ID_COLLISIONS = """
SELECT tower_id, count(DISTINCT region) AS region_count,
    string_agg(DISTINCT region, '|' ORDER BY region) AS regions, count(*) AS readings,
    count(DISTINCT event_timestamp_utc) FILTER (reporters > 1) AS colliding_instants,
    count(*) - count(DISTINCT event_timestamp_utc) AS readings_lost
FROM (
    SELECT *, count(*) OVER (PARTITION BY tower_id, event_timestamp_utc) AS reporters
    FROM silver_archive
) GROUP BY tower_id HAVING region_count > 1"""

REGION_ID_GROUPS = """
WITH RECURSIVE towers AS MATERIALIZED (SELECT DISTINCT region, tower_id FROM silver_archive),
reach (region, other) AS (
    SELECT region, region FROM towers
    UNION
    SELECT reach.region, b.region
    FROM reach JOIN towers a ON a.region = reach.other JOIN towers b USING (tower_id)
), members AS (SELECT region, min(other) AS group_name FROM reach GROUP BY ALL),
shared AS (
    SELECT group_name, tower_id FROM towers JOIN members USING (region)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_regions,
    (SELECT count(*) FROM shared WHERE shared.group_name = members.group_name) AS shared_ids
FROM members"""

WRONG_CLOCK_TOWERS = f"""
SELECT region, tower_id, count(*) AS readings, count(DISTINCT event_date) AS stray_dates,
    min(event_date - file_date)::INT AS least_day_offset,
    max(event_date - file_date)::INT AS greatest_day_offset, max(file_date) AS last_file_date
FROM {SILVER} WHERE abs(event_date - file_date) > 7 GROUP BY ALL"""

REGION_NAME_VARIANTS = r"""
SELECT region, row_count, first(region) OVER spellings AS usual_region,
    first(row_count) OVER spellings AS usual_row_count
FROM (SELECT trim(region, ' ') AS region, count(*) AS row_count FROM bronze_readings GROUP BY ALL)
WHERE regexp_matches(region, '[^ \t\r\n]')
WINDOW spellings AS (
    PARTITION BY lower(regexp_replace(region, '[ \t\r\n]', '', 'g')) ORDER BY row_count DESC, region
)
QUALIFY region <> usual_region"""
