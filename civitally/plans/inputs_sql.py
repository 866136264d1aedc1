"""DuckDB CTEs for the cleaned inputs, shared by the ``*_sql`` modules."""

_WHITESPACE_CHARS = "' ' || chr(9) || chr(13)"

INTEGERS = f"""
integers AS (
    SELECT file_name, CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+')
                           THEN TRY_CAST(digits AS BIGINT) END AS n
    FROM (SELECT file_name, trim(line, {_WHITESPACE_CHARS}) AS digits FROM integer_lines)
)"""

PM10_READINGS = rf"""
pm10_readings AS (
    SELECT f[1] AS sensor_id, TRY_CAST(f[2] AS DATE) AS reading_date,
           TRY_CAST(f[3] AS DOUBLE) AS pm10
    FROM (SELECT [trim(part, {_WHITESPACE_CHARS}) FOR part IN string_split(line, ',')] AS f FROM pm10_lines)
    WHERE len(f) = 3 AND f[1] <> '' AND TRY_CAST(f[2] AS DATE) IS NOT NULL
      AND regexp_full_match(f[2], '\d\d\d\d-\d\d-\d\d')
      AND regexp_full_match(f[3], '[+-]?\d+(\.\d+)?')
)"""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",][^,]*|)"""
_PRODUCT_LINE_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 5) + "$"
PRODUCTS = rf"""
product_fields AS (
    SELECT [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN [g.a, g.b, g.c, g.d, g.e]] AS f
    FROM (SELECT regexp_extract(line, '{_PRODUCT_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e']) AS g
          FROM shop_file_lines
          WHERE file_name LIKE '%.csv' AND regexp_matches(line, '{_PRODUCT_LINE_PATTERN}'))
),
products AS (
    SELECT * EXCLUDE (f)
    FROM (SELECT f, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS prodotto, f[3] AS categoria,
                 TRY_CAST(f[4] AS DOUBLE) AS prezzo, TRY_CAST(f[5] AS INTEGER) AS quantita
          FROM product_fields)
    WHERE (f[1] IS NULL OR id IS NOT NULL AND regexp_full_match(f[1], '[+-]?\d+'))
      AND (f[4] IS NULL OR isfinite(prezzo) AND regexp_full_match(f[4], '[-+.\deE]+'))
      AND (f[5] IS NULL OR quantita IS NOT NULL AND regexp_full_match(f[5], '[+-]?\d+'))
)"""


def _extract_json_value(path: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON path from ``body``, or null if its type is incompatible."""
    json_types = {"VARCHAR": "'VARCHAR'", "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'"}
    return f"""CASE WHEN json_type(body, {path}) IN ({json_types.get(sql_type, "'BIGINT', 'UBIGINT'")})
        THEN TRY_CAST(json_extract_string(body, {path}) AS {sql_type}) END"""


def _json_object_or_null(column: str) -> str:
    return f"CASE WHEN json_valid({column}) AND regexp_matches({column}, '^\\s*[{{]') THEN {column} END"


ORDERS = f"""
shop_orders AS (
    SELECT * EXCLUDE (body)
    FROM (SELECT body, {_extract_json_value("'$.cliente'", "VARCHAR")} AS cliente,
                 {_extract_json_value("'$.importo'", "DOUBLE")} AS importo,
                 {_extract_json_value("'$.ordine_id'", "BIGINT")} AS ordine_id,
                 {_extract_json_value("'$.stato'", "VARCHAR")} AS stato
          FROM (SELECT {_json_object_or_null("line")} AS body FROM shop_file_lines
                WHERE file_name LIKE '%.json'))
    WHERE body IS NOT NULL
      AND (cliente IS NULL) = (json_extract_string(body, '$.cliente') IS NULL)
      AND (importo IS NULL) = (json_extract_string(body, '$.importo') IS NULL)
      AND (ordine_id IS NULL) = (json_extract_string(body, '$.ordine_id') IS NULL)
      AND (stato IS NULL) = (json_extract_string(body, '$.stato') IS NULL)
)"""

MESSAGES = rf"""
feeds (topic, source, id_path, place_path, speed_path) AS (
    VALUES ('traffic-sensors', 'sensor', '$.sensor_id', '$.location',
            '$.measurements.avg_speed_kmh'),
           ('gps-tracking', 'bus', '$.vehicle_id', '$', '$.speed_kmh'),
           ('mobile-app', 'app', '$.user_id', '$', '$.speed_kmh')
),
bodies AS (SELECT *, {_json_object_or_null("payload")} AS body FROM topic_messages),
fields AS (
    SELECT message_id, topic, source, received_at, payload, body,
           nullif({_extract_json_value("id_path", "VARCHAR")}, '') AS device_id,
           CASE WHEN regexp_full_match(
                    json_extract_string(body, '$.timestamp'),
                    '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
           {_extract_json_value("place_path || '.lat'", "DOUBLE")} AS lat,
           {_extract_json_value("place_path || '.lon'", "DOUBLE")} AS lon,
           {_extract_json_value("speed_path", "DOUBLE")} AS speed,
           CASE WHEN source = 'sensor'
                THEN {_extract_json_value("'$.measurements.vehicle_count'", "INTEGER")} END AS vehicle_count,
           {_extract_json_value("'$.measurements.occupancy_percentage'", "DOUBLE")} AS occupancy_percentage
    FROM bodies JOIN feeds USING (topic)
),
messages AS (
    SELECT *, CASE WHEN body IS NULL THEN 'malformed'
                   WHEN device_id IS NULL THEN 'no_id'
                   WHEN ts IS NULL THEN 'bad_time'
                   WHEN ts > received_at THEN 'future_time'
                   WHEN speed IS NULL OR speed NOT BETWEEN 0 AND 250 THEN 'bad_speed' END AS reason
    FROM fields
),
from_broker AS (
    SELECT message_id AS reading_id, device_id AS sensor_id, ts, received_at, speed, vehicle_count,
           occupancy_percentage
    FROM messages WHERE source = 'sensor' AND reason IS NULL
),
subscriptions AS (
    SELECT DISTINCT nullif({_extract_json_value("'$.user_id'", "VARCHAR")}, '') AS user_id,
                    nullif({_extract_json_value("'$.zone_id'", "VARCHAR")}, '') AS zone_id
    FROM bodies WHERE topic = 'alert-subscriptions'
)"""

# Must follow MESSAGES in the WITH clause. The 0.005-degree latitude band covers the 500 m radius.
NEAREST_INTERSECTIONS = """
positions AS (
    SELECT * FROM messages
    WHERE source <> 'sensor' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
nearest AS (
    SELECT p.message_id, x.sensor_id, x.zone_id,
           2 * 6371000 * asin(sqrt(pow(sin(radians(p.lat - x.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(x.lat))
                 * pow(sin(radians(p.lon - x.lon) / 2), 2))) AS distance_m
    FROM positions p JOIN intersections x ON x.lat BETWEEN p.lat - 0.005 AND p.lat + 0.005
    WHERE x.lat BETWEEN -90 AND 90 AND x.lon BETWEEN -180 AND 180 AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance_m, x.sensor_id) = 1
)"""

ARCHIVED_READINGS = """
archived AS (
    SELECT reading_id, sensor_id, ts, received_at, measurements.avg_speed_kmh AS speed,
           measurements.vehicle_count, measurements.occupancy_percentage
    FROM sensor_readings WHERE ts <= received_at AND speed BETWEEN 0 AND 250
)"""

ON_TIME = "epoch_us(received_at) - epoch_us(ts) <= 600000000"

CURRENT_INCIDENTS = """
incidents AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY revision DESC) = 1
)"""

CORRECTED_WEATHER = """
weather AS (
    SELECT * FROM weather_reports
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY report_id DESC) = 1
)"""


def floor_timestamp(ts_expr: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds`` since the epoch."""
    return f"to_timestamp(floor(epoch({ts_expr}) / {seconds}) * {seconds})"


def to_utc(ts_expr: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({ts_expr}))"


def build_window_ctes(from_clause: str) -> str:
    """Build the ``zoned``, ``windows``, ``latest`` and ``hours`` CTEs over the given readings."""
    return f"""
zoned AS (
    SELECT r.*, coalesce(x.zone_id, 'UNKNOWN') AS zone_id, {floor_timestamp("ts", 300)} AS window_start,
           {floor_timestamp("ts", 3600)} AS hour_start,
           isodow({to_utc("ts")})::INTEGER AS iso_weekday,
           hour({to_utc("ts")})::INTEGER AS hour_of_day
    FROM (SELECT * FROM {from_clause}) r LEFT JOIN intersections x USING (sensor_id)
),
windows AS (
    SELECT *,
           CASE WHEN avg_speed < 20 AND speed_stddev > 10
                THEN if(avg_speed < 10, 'severe', 'moderate') END AS alert_level,
           CASE WHEN free_flow_speed > 0 AND avg_speed > 0
                THEN 1 - current_speed / free_flow_speed
                         * (1 + coalesce(speed_stddev, 0) / avg_speed) END AS congestion_index
    FROM (SELECT zone_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
                 count(*) AS readings, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_stddev,
                 sum(vehicle_count)::BIGINT AS total_vehicles,
                 last(speed ORDER BY ts, reading_id) AS current_speed
          FROM zoned GROUP BY zone_id, window_start)
    LEFT JOIN (SELECT zone_id, max(speed_limit_kmh) AS free_flow_speed FROM intersections
               WHERE zone_id <> 'UNKNOWN' GROUP BY zone_id) USING (zone_id)
),
latest AS (
    SELECT * FROM windows QUALIFY window_start = max(window_start) OVER (PARTITION BY zone_id)
),
hours AS (
    SELECT zone_id, hour_start, count(DISTINCT window_start) AS windows, count(*) AS readings,
           avg(speed) AS avg_speed, sum(vehicle_count)::BIGINT AS total_vehicles
    FROM zoned GROUP BY zone_id, hour_start
)"""


ARCHIVE_WINDOWS = f"{ARCHIVED_READINGS}, {build_window_ctes('archived')}"
WINDOW_COLUMNS = "zone_id, window_start, window_end, readings, avg_speed, speed_stddev, total_vehicles"
ALERT_COLUMNS = (
    "zone_id, window_start, avg_speed, speed_stddev, total_vehicles, alert_level"
)
