"""DuckDB SQL for the final results of the zone streams."""

from civitally.plans.inputs_sql import (
    ALERT_COLUMNS,
    ARCHIVED_READINGS,
    ON_TIME,
    WINDOW_COLUMNS,
    build_window_ctes,
)

_ON_TIME_WINDOWS = (
    f"{ARCHIVED_READINGS}, {build_window_ctes(f'archived WHERE {ON_TIME}')}"
)
_WATERMARK = "(SELECT max(ts) - INTERVAL 10 MINUTE FROM zoned)"

ZONE_WINDOW_STATS_STREAM = (
    f"WITH {_ON_TIME_WINDOWS} SELECT {WINDOW_COLUMNS} FROM windows"
)

CONGESTION_ALERTS_STREAM = f"""WITH {_ON_TIME_WINDOWS}
SELECT {ALERT_COLUMNS} FROM windows WHERE alert_level IS NOT NULL AND window_end <= {_WATERMARK}"""

ZONE_HOURLY_ROLLUP_STREAM = f"""WITH {_ON_TIME_WINDOWS}
FROM hours WHERE hour_start + INTERVAL 1 HOUR <= {_WATERMARK}"""

ZONE_CURRENT_STATE_STREAM = (
    f"WITH {_ON_TIME_WINDOWS} SELECT {WINDOW_COLUMNS} FROM latest"
)

TOP_CONGESTED_ZONES_STREAM = f"""WITH {_ON_TIME_WINDOWS}
SELECT (row_number() OVER (ORDER BY congestion_index DESC, zone_id))::INTEGER AS zone_rank, *
FROM (SELECT zone_id, window_start, round(l.congestion_index, 6) AS congestion_index
      FROM latest l WHERE l.congestion_index IS NOT NULL)
QUALIFY zone_rank <= 10"""
