"""DuckDB SQL for the final results of the feed streams."""

from civitally.plans.inputs_sql import (
    MESSAGES,
    NEAREST_INTERSECTIONS,
    ON_TIME,
    floor_timestamp,
)

SENSOR_MESSAGE_INGEST_STREAM = f"""WITH {MESSAGES}
SELECT message_id, device_id AS sensor_id, ts, lat, lon, vehicle_count, speed AS avg_speed_kmh,
       occupancy_percentage
FROM messages WHERE source = 'sensor' AND reason IS NULL"""

READINGS_WITH_WEATHER_STREAM = f"""
WITH quarters AS (
    SELECT *, {floor_timestamp("ts", 900)} AS quarter_start FROM weather_reports
    QUALIFY row_number() OVER (PARTITION BY quarter_start ORDER BY ts DESC, report_id DESC) = 1
)
SELECT reading_id, sensor_id, r.ts, report_id, temp_c, rain_mm
FROM sensor_readings r LEFT JOIN quarters ON quarter_start = {floor_timestamp("r.ts", 900)}"""

_OBSERVATIONS = f"""{MESSAGES}, {NEAREST_INTERSECTIONS},
observed AS (
    SELECT coalesce(if(source = 'sensor', x.zone_id, nearest.zone_id), 'UNKNOWN') AS zone_id,
           {floor_timestamp("ts", 300)} AS window_start, source, speed, vehicle_count
    FROM messages LEFT JOIN nearest USING (message_id)
    LEFT JOIN intersections x ON x.sensor_id = device_id
    WHERE reason IS NULL AND {ON_TIME}
)"""

MULTI_SOURCE_ZONE_SPEED_STREAM = f"""WITH {_OBSERVATIONS}
SELECT zone_id, window_start, count(*) FILTER (source = 'sensor') AS sensor_messages,
       count(*) FILTER (source = 'bus') AS bus_messages,
       count(*) FILTER (source = 'app') AS app_messages, avg(speed) AS avg_speed
FROM observed GROUP BY ALL"""

MULTI_SOURCE_MONITOR_STREAM = f"""WITH {_OBSERVATIONS}
SELECT zone_id, window_start, count(*) AS observations, avg(speed) AS avg_speed,
       stddev_samp(speed) AS speed_stddev, sum(vehicle_count)::BIGINT AS total_vehicles,
       CASE WHEN avg_speed < 20 AND speed_stddev > 10
            THEN if(avg_speed < 10, 'severe', 'moderate') END AS alert_level,
       window_start = max(window_start) OVER (PARTITION BY zone_id) AS is_current
FROM observed GROUP BY zone_id, window_start"""
