"""DuckDB SQL equivalents of the feed jobs."""

from civitally.plans.inputs_sql import (
    CORRECTED_WEATHER,
    MESSAGES,
    NEAREST_INTERSECTIONS,
)

UNIFIED_OBSERVATIONS = f"""WITH {MESSAGES}
SELECT message_id, source, device_id, ts, lat, lon, speed AS speed_kmh, vehicle_count
FROM messages WHERE reason IS NULL"""

MESSAGE_QUARANTINE = f"""WITH {MESSAGES}
SELECT message_id, topic, reason, payload FROM messages WHERE reason IS NOT NULL"""

POSITION_ZONE_MATCH = f"""WITH {MESSAGES}, {NEAREST_INTERSECTIONS}
SELECT message_id, sensor_id, coalesce(zone_id, 'UNKNOWN') AS zone_id, distance_m
FROM positions LEFT JOIN nearest USING (message_id)"""

READINGS_WITH_WEATHER = f"""WITH {CORRECTED_WEATHER}
SELECT reading_id, sensor_id, r.ts, w.ts AS weather_ts, temp_c, rain_mm
FROM sensor_readings r ASOF LEFT JOIN weather w ON r.ts >= w.ts"""

SENSOR_FEED_HEALTH = """
WITH checked AS (
    SELECT sensor_id, reading_id, ts, epoch_us(received_at) - epoch_us(ts) AS delay,
           ts <= received_at AND measurements.avg_speed_kmh BETWEEN 0 AND 250 AS ok
    FROM sensor_readings
)
SELECT coalesce(r.sensor_id, x.sensor_id) AS sensor_id, x.sensor_id IS NOT NULL AS registered,
       coalesce(x.zone_id, 'UNKNOWN') AS zone_id, count(reading_id) AS readings,
       count(*) FILTER (ok) AS usable, count(*) FILTER (ok AND delay >= 60000000) AS slow,
       max(ts) FILTER (ok) AS last_ts
FROM checked r FULL JOIN intersections x ON r.sensor_id = x.sensor_id
GROUP BY 1, 2, 3"""
