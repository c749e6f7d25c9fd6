"""Reference SQL for the expected results of the landing queries."""

from towerlake.queries.common_sql import (
    GOLD_MEASURES,
    HEADER,
    READING_KEY,
    validated_rows_sql,
    parsed_lines_sql,
)

AUDITED_FILES = rf"""(
    SELECT *, problems = '' AS accepted FROM (
        SELECT *, concat_ws(',',
            CASE WHEN file_date IS NULL THEN 'bad_name' END,
            CASE WHEN count(file_date) OVER (PARTITION BY feed_id, file_date) > 1
                 THEN 'several_files' END,
            CASE WHEN size_bytes = 0 THEN 'empty_file' END,
            CASE WHEN size_bytes > 0 AND header_line <> {HEADER} THEN 'bad_header' END
        ) AS problems
        FROM (
            SELECT *, strlen(file_text) AS size_bytes,
                regexp_split_to_array(file_text, '\r?\n') AS lines, lines[1] AS header_line,
                try_strptime(
                    regexp_extract(source_path, '(^|/)readings_([0-9]{{8}})\.csv$', 2), '%Y%m%d'
                )::DATE AS file_date
            FROM landing_files
        )
    )
)"""

LANDING_CONTRACT_AUDIT = f"""
SELECT file_id, feed_id, file_date, size_bytes, problems, accepted FROM {AUDITED_FILES}"""

SOURCES_TO_PROCESS = f"""
SELECT file_id, feed_id, source_sha256,
    CASE WHEN bool_or(status = 'SUCCESS') THEN 'SKIP' WHEN count(status) > 0 THEN 'RETRY'
         ELSE 'NEW' END AS decision,
    last(run_id ORDER BY event_timestamp_utc, run_id) FILTER (status = 'SUCCESS') AS original_run_id
FROM (
    SELECT file_id, feed_id, sha256(file_text) AS source_sha256 FROM {AUDITED_FILES} WHERE accepted
) LEFT JOIN manifest_events USING (feed_id, source_sha256)
GROUP BY ALL"""

HEADER_DRIFT = f"""
SELECT feed_id, header_line,
    coalesce(array_to_string([n FOR n IN required IF n NOT IN given], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN given IF n NOT IN required], ','), '')
        AS unexpected_columns,
    [n FOR n IN given IF n IN required] <> [n FOR n IN required IF n IN given] AS reordered,
    count(*) AS file_count, min(modified_at) AS first_seen
FROM (
    SELECT *, string_split({HEADER}, ',') AS required,
        list_filter(spelled, lambda n, i: n <> '' AND list_position(spelled, n) = i) AS given
    FROM (
        SELECT *, [lower(trim(n, ' ')) FOR n IN string_split(header_line, ',')] AS spelled
        FROM {AUDITED_FILES} WHERE problems LIKE '%bad_header'
    )
) GROUP BY ALL"""

FILE_FRESHNESS = f"""
SELECT feed_id, processing_date, min(modified_at) AS first_arrival,
    CASE WHEN first_arrival IS NULL THEN 'MISSING'
         WHEN first_arrival > processing_date + INTERVAL 32 HOURS THEN 'LATE'
         ELSE 'ON_TIME' END AS status,
    CASE status WHEN 'ON_TIME' THEN 0
         WHEN 'LATE' THEN date_sub('second', processing_date + INTERVAL 32 HOURS, first_arrival)
    END AS seconds_late
FROM (
    SELECT feed_id, DATE '2024-11-04' + unnest(range(10))::INT AS processing_date
    FROM (SELECT DISTINCT feed_id FROM landing_files)
) LEFT JOIN (
    SELECT feed_id, file_date AS processing_date, modified_at FROM {AUDITED_FILES}
) USING (feed_id, processing_date)
GROUP BY feed_id, processing_date"""

MISSING_FILE_HEADLINES = f"""
SELECT feed_id, processing_date, processing_date + INTERVAL 32 HOURS AS deadline,
    'No file for ' || processing_date || ' has arrived' AS message,
    '[MISSING] feed-' || feed_id || ' / landing: ' || message AS alert_text
FROM (
    SELECT feed_id, DATE '2024-11-04' + unnest(range(10))::INT AS processing_date
    FROM (SELECT feed_id FROM landing_files UNION SELECT feed_id FROM manifest_events)
    EXCEPT SELECT feed_id, file_date FROM {AUDITED_FILES}
)"""

_CONFORMING_LINES = f"""(
    SELECT l.* FROM delivery_lines l JOIN deliveries USING (delivery_id)
    WHERE file_name = 'readings_' || strftime(processing_date, '%Y%m%d') || '.csv'
        AND header_line = {HEADER}
)"""

CORRUPT_LINE_CAUSES = f"""
SELECT delivery_id, cause, count(*) AS line_count, min(line_id) AS first_line_id,
    arg_min(line_text, line_id) AS example
FROM {parsed_lines_sql(_CONFORMING_LINES)} WHERE cause IS NOT NULL GROUP BY ALL"""

_ACCEPTED_LINES = f"""(
    SELECT file_id AS run_id, file_date, true AS file_name_valid, unnest(lines[2:]) AS line_text
    FROM {AUDITED_FILES} WHERE accepted
)"""

LANDING_FOLDER_INGEST = f"""
SELECT file_id, feed_id, f.file_date, count(run_id) AS input_rows,
    count(corrupt_record) AS corrupt_rows,
    count(*) FILTER (quality_errors <> '') AS invalid_rows,
    count(*) FILTER (quality_warnings <> '') AS warning_rows,
    CASE WHEN invalid_rows * 100 >= input_rows THEN 'FAIL'
         WHEN invalid_rows * 1000 >= input_rows OR warning_rows > 0 THEN 'WARN'
         ELSE 'PASS' END AS status
FROM {AUDITED_FILES} f LEFT JOIN {validated_rows_sql(parsed_lines_sql(_ACCEPTED_LINES))} ON run_id = file_id
WHERE accepted GROUP BY file_id, feed_id, f.file_date"""

SIDE_FEEDS_LOAD = f"""
WITH waiting AS MATERIALIZED (
    SELECT file_id, feed_id, source_sha256, status,
        row_number() OVER (ORDER BY modified_at, file_id) AS place
    FROM ({SOURCES_TO_PROCESS}) JOIN ({LANDING_FOLDER_INGEST}) USING (file_id, feed_id)
    JOIN landing_files USING (file_id, feed_id) WHERE decision <> 'SKIP'
), received AS MATERIALIZED (
    FROM waiting w JOIN {validated_rows_sql(parsed_lines_sql(_ACCEPTED_LINES))} ON run_id = file_id
    WHERE NOT EXISTS (
        FROM waiting e WHERE e.feed_id = w.feed_id AND e.source_sha256 = w.source_sha256
            AND e.place < w.place AND e.status <> 'FAIL'
    )
), rebuilds AS (
    SELECT feed_id, event_date, max(place) AS last_place, arg_max(file_id, place) AS last_file_id
    FROM received WHERE status <> 'FAIL' GROUP BY ALL
), published AS (
    FROM received JOIN rebuilds USING (feed_id, event_date) WHERE place <= last_place
    QUALIFY row_number() OVER (PARTITION BY feed_id, {READING_KEY} ORDER BY place DESC) = 1
        AND quality_errors = ''
)
SELECT feed_id, region, event_date, {GOLD_MEASURES}, last_file_id FROM published GROUP BY ALL"""
