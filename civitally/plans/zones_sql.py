"""DuckDB SQL for the expected results of the zone jobs."""

from civitally.plans.inputs_sql import (
    ALERT_COLUMNS,
    ARCHIVE_WINDOWS,
    CURRENT_INCIDENTS,
    MESSAGES,
    WINDOW_COLUMNS,
)

ZONE_WINDOW_STATS = f"WITH {ARCHIVE_WINDOWS} SELECT {WINDOW_COLUMNS} FROM windows"

ZONE_HOURLY_ROLLUP = f"WITH {ARCHIVE_WINDOWS} FROM hours"

TRAFFIC_PATTERNS = f"""WITH {ARCHIVE_WINDOWS}
SELECT zone_id, iso_weekday, hour_of_day, count(*) AS readings, avg(speed) AS avg_speed,
       stddev_samp(speed) AS speed_stddev, avg(vehicle_count) AS avg_vehicles
FROM zoned GROUP BY ALL"""

ZONE_HISTORY_LOOKUP = f"""{ZONE_WINDOW_STATS}
WHERE zone_id = 'ZN_000000' AND window_start >= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2025-03-24 00:00:00+00'"""

ZONE_FREE_FLOW_SPEED = f"""WITH {ARCHIVE_WINDOWS}
SELECT zone_id, count(*) AS readings, quantile_cont(speed, 0.95) AS p95_speed
FROM zoned GROUP BY ALL"""

ZONE_CONGESTION_INDEX = f"""WITH {ARCHIVE_WINDOWS}
SELECT zone_id, window_start, current_speed, avg_speed, free_flow_speed, congestion_index
FROM windows"""

ZONE_CONGESTION_INDEX_CALIBRATED = f"""WITH {ARCHIVE_WINDOWS}
SELECT zone_id, window_start, current_speed, avg_speed, p95 AS free_flow_speed,
       CASE WHEN p95 > 0 AND avg_speed > 0
            THEN 1 - current_speed / p95 * (1 + coalesce(speed_stddev, 0) / avg_speed)
       END AS congestion_index
FROM windows
LEFT JOIN (SELECT zone_id, quantile_cont(speed, 0.95) AS p95 FROM zoned
           WHERE zone_id <> 'UNKNOWN' GROUP BY zone_id) USING (zone_id)"""

ZONE_CONGESTION_RANKING = f"""WITH {ARCHIVE_WINDOWS}
SELECT *, (rank() OVER (PARTITION BY window_start ORDER BY congestion_index DESC))::INTEGER
              AS zone_rank
FROM (SELECT window_start, zone_id, round(w.congestion_index, 6) AS congestion_index
      FROM windows w WHERE w.congestion_index IS NOT NULL)"""

CONGESTION_ALERTS = f"""WITH {ARCHIVE_WINDOWS}
SELECT {ALERT_COLUMNS} FROM windows WHERE alert_level IS NOT NULL"""

CONGESTION_EPISODES = f"""WITH {ARCHIVE_WINDOWS},
alerts AS (
    SELECT *, lag(window_end) OVER in_time IS DISTINCT FROM window_start AS after_gap
    FROM windows WHERE alert_level IS NOT NULL
    WINDOW in_time AS (PARTITION BY zone_id ORDER BY window_start)
)
SELECT zone_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
       count(*) FILTER (alert_level = 'severe') AS severe_windows, min(avg_speed) AS lowest_speed,
       sum(total_vehicles)::BIGINT AS total_vehicles
FROM (SELECT *, count_if(after_gap) OVER (PARTITION BY zone_id ORDER BY window_start) AS episode
      FROM alerts)
GROUP BY zone_id, episode"""

ACTIVE_ALERTS = f"""WITH {ARCHIVE_WINDOWS}
SELECT {ALERT_COLUMNS} FROM latest WHERE alert_level IS NOT NULL"""

ALERTS_WITH_INCIDENTS = f"""WITH {ARCHIVE_WINDOWS}, {CURRENT_INCIDENTS}
SELECT w.zone_id, window_start, count(incident_id) AS incidents,
       last(incident_id ORDER BY starts_at, incident_id) AS latest_incident_id
FROM windows w LEFT JOIN incidents i
  ON i.zone_id = w.zone_id AND starts_at < window_end
 AND (ends_at IS NULL OR ends_at > greatest(starts_at, window_start))
WHERE alert_level IS NOT NULL GROUP BY ALL"""

ALERT_SUBSCRIBER_FANOUT = f"""WITH {ARCHIVE_WINDOWS}, {MESSAGES}
SELECT user_id, zone_id, window_start, alert_level FROM latest JOIN subscriptions USING (zone_id)
WHERE alert_level IS NOT NULL AND user_id IS NOT NULL"""
