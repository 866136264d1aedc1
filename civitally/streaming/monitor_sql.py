"""DuckDB SQL for the traffic monitor's final windows."""

from civitally.plans.inputs_sql import (
    ARCHIVED_READINGS,
    MESSAGES,
    ON_TIME,
    build_window_ctes,
)

MESSAGE_WINDOWS = f"{MESSAGES}, {build_window_ctes(f'from_broker WHERE {ON_TIME}')}"

TRAFFIC_MONITOR_STREAM = f"""WITH {MESSAGE_WINDOWS}
SELECT zone_id, window_start, readings, avg_speed, speed_stddev, total_vehicles, alert_level
FROM windows"""

LIVE_ZONE_STATUS = f"""WITH {MESSAGE_WINDOWS}
SELECT zone_id, window_start, readings, avg_speed, speed_stddev, total_vehicles,
       rounded AS congestion_index,
       if(rounded IS NULL, NULL, rank() OVER (ORDER BY rounded DESC))::INTEGER AS zone_rank,
       alert_level
FROM (SELECT *, round(congestion_index, 6) AS rounded FROM latest)"""

MONITOR_RETENTION_STREAM = f"""WITH {ARCHIVED_READINGS}, {build_window_ctes(f'archived WHERE {ON_TIME}')},
clock AS (SELECT epoch_us(max(received_at)) AS now_us FROM sensor_readings),
aged AS (
    SELECT *, now_us - epoch_us(ts) <= 7 * 86400e6 AS in_raw,
           now_us - epoch_us(hour_start) <= 30 * 86400e6 AS in_hours
    FROM zoned, clock
)
SELECT zone_id, count(*) FILTER (in_raw) AS raw_readings,
       count(DISTINCT hour_start) FILTER (in_hours) AS hours,
       count(*) FILTER (in_hours) AS hourly_readings,
       avg(speed) FILTER (in_hours) AS hourly_avg_speed, count(*) AS pattern_readings
FROM aged GROUP BY zone_id"""
