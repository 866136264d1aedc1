"""DuckDB SQL equivalents of the forecast feature jobs."""

from civitally.plans.inputs_sql import (
    ARCHIVE_WINDOWS,
    CORRECTED_WEATHER,
    CURRENT_INCIDENTS,
    to_utc,
)


def _index_at_offset(minutes: int) -> str:
    return f"""(SELECT o.congestion_index FROM windows o WHERE o.zone_id = w.zone_id
                AND o.window_start = w.window_start + to_minutes({minutes}))"""


FORECAST_LAG_FEATURES = f"""WITH {ARCHIVE_WINDOWS}
SELECT zone_id, window_start, congestion_index,
       {_index_at_offset(-5)} AS lag_5, {_index_at_offset(-10)} AS lag_10, {_index_at_offset(-15)} AS lag_15,
       {_index_at_offset(15)} AS target_15, {_index_at_offset(30)} AS target_30
FROM windows w WHERE congestion_index IS NOT NULL"""

FORECAST_CONTEXT_FEATURES = f"""WITH {ARCHIVE_WINDOWS}, {CORRECTED_WEATHER}, {CURRENT_INCIDENTS},
usual AS (
    SELECT h.zone_id, h.hour_start, avg(r.speed) AS usual_speed
    FROM (SELECT DISTINCT zone_id, hour_start, iso_weekday, hour_of_day FROM zoned) h
    JOIN zoned r USING (zone_id, iso_weekday, hour_of_day)
    WHERE r.hour_start < h.hour_start GROUP BY ALL
)
SELECT zone_id, window_start, iso_weekday,
       month({to_utc("window_start")})::INTEGER AS month_of_year,
       round(sin(2 * pi() * hour_of_day / 24), 9) + 0 AS hour_sin,
       round(cos(2 * pi() * hour_of_day / 24), 9) + 0 AS hour_cos,
       usual_speed, temp_c, rain_mm,
       EXISTS (FROM incidents i
               WHERE kind = 'special_event' AND i.zone_id = w.zone_id AND starts_at <= window_start
                 AND (ends_at IS NULL OR ends_at > window_start)) AS special_event
FROM (SELECT DISTINCT zone_id, window_start, hour_start, iso_weekday, hour_of_day FROM zoned) w
LEFT JOIN usual USING (zone_id, hour_start)
ASOF LEFT JOIN weather ON window_start >= weather.ts"""
