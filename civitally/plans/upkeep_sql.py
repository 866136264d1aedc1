"""DuckDB SQL for the expected table contents after each maintenance job's first run."""

from civitally.plans.inputs_sql import (
    ARCHIVE_WINDOWS,
    ARCHIVED_READINGS,
    CURRENT_INCIDENTS,
    MESSAGES,
    build_window_ctes,
)

RAW_TRAFFIC_MERGE = f"""WITH {ARCHIVED_READINGS}, {MESSAGES}
SELECT sensor_id, ts, vehicle_count, speed AS avg_speed_kmh, occupancy_percentage, received_at
FROM (SELECT *, 0 AS precedence FROM archived UNION ALL SELECT *, 1 FROM from_broker)
WHERE sensor_id <> '' AND ts + INTERVAL 168 HOUR >= greatest(
    (SELECT max(received_at) FROM sensor_readings), (SELECT max(received_at) FROM topic_messages))
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts ORDER BY received_at DESC, precedence DESC, reading_id DESC) = 1"""

INCIDENT_REPORTS_UPSERT = f"""WITH {CURRENT_INCIDENTS}
SELECT * FROM incidents
WHERE reported_at + INTERVAL (90 * 24) HOUR >= (SELECT max(reported_at) FROM incident_reports)"""

TRAFFIC_PATTERNS_MERGE = f"""
WITH {ARCHIVED_READINGS}, {MESSAGES}, {build_window_ctes("archived UNION ALL FROM from_broker")}
SELECT zone_id, iso_weekday, hour_of_day, count(*) AS readings, avg(speed) AS avg_speed,
       stddev_samp(speed) AS speed_stddev
FROM zoned GROUP BY ALL"""

RETENTION_SWEEP = f"""WITH {ARCHIVE_WINDOWS},
collections (collection_name, days) AS (
    VALUES ('raw_traffic_data', 7), ('aggregated_hourly', 30), ('traffic_patterns', NULL),
           ('incident_reports', 90)
),
entries (collection_name, entry_time) AS (
    SELECT 'raw_traffic_data', coalesce(ts, received_at) FROM sensor_readings
    UNION ALL SELECT 'aggregated_hourly', hour_start FROM hours
    UNION ALL SELECT 'traffic_patterns', min(ts) FROM zoned
              GROUP BY zone_id, iso_weekday, hour_of_day
    UNION ALL SELECT 'incident_reports', reported_at FROM incident_reports
)
SELECT collection_name, count(entry_time) - count(*) FILTER (too_old) AS kept,
       count(*) FILTER (too_old) AS expired
FROM (SELECT *, entry_time + to_hours(days * 24) < (SELECT max(received_at) FROM sensor_readings)
                    AS too_old
      FROM collections LEFT JOIN entries USING (collection_name))
GROUP BY ALL"""
