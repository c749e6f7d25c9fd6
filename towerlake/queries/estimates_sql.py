"""Reference SQL for the ground-truth values and labels used to evaluate estimates and models."""

from towerlake.queries.common_sql import VALIDATED_ROWS
from towerlake.queries.monitoring_sql import LABELLED_HOURS

EXACT_ACTIVE_TOWERS = f"""
WITH heard AS (
    SELECT DISTINCT unnest(['region', 'all']) AS scope, unnest([region, '']) AS region,
        event_date, (region, tower_id) AS tower
    FROM {VALIDATED_ROWS} WHERE tower_id > 0 AND region <> '' AND event_date IS NOT NULL
)
SELECT scope, region, d.event_date,
    count(DISTINCT tower) FILTER (h.event_date = d.event_date) AS towers_day,
    count(DISTINCT tower) AS towers_7d
FROM (SELECT DISTINCT scope, region, event_date FROM heard) d JOIN heard h USING (scope, region)
WHERE h.event_date BETWEEN d.event_date - 6 AND d.event_date GROUP BY ALL"""

HELD_OUT_INCIDENT_LABELS = f"""
SELECT region, event_hour_utc, is_incident FROM {LABELLED_HOURS}
WHERE event_date > (SELECT max(event_date) - 14 FROM hourly_archive)"""

HELD_OUT_VOLUMES = """
WITH marked AS (
    SELECT *, event_date > max(event_date) OVER () - 7 AS held_out FROM hourly_archive
)
SELECT now.region, now.event_hour_utc, now.total_data_volume_mb AS actual_volume_mb,
    past.total_data_volume_mb AS last_week_volume_mb
FROM marked now LEFT JOIN marked past
    ON past.region = now.region AND past.event_hour_utc = now.event_hour_utc - INTERVAL 7 DAYS
WHERE now.held_out AND now.region IN (SELECT region FROM marked WHERE NOT held_out)"""
