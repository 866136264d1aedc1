"""Build a shuffled copy of a data directory with synthetic edge-case values injected."""

import duckdb

from civitally.sources.tables import table_path

EDGE_CASE_NUMBERS = ["NULL", "'nan'", "'inf'", "'-inf'", "'-0.0'"]
EDGE_CASE_TIMESTAMPS = [
    "'0001-01-02 00:00:00+00'",
    "'1500-03-01 00:01:00+00'",
    "'1969-12-31 23:59:59.5+00'",
    "'9999-12-30 00:00:00+00'",
]


def texts(*values):
    return [f"'{value}'" for value in values]


def build_payload_variants(field, *values):
    """Build SQL expressions that override a payload field, moving its old value to an unknown key."""
    return [
        f"""replace(payload, '{field}":', '{field}":{value},"x":')"""
        for value in values
    ]


def build_measurement_variants(field, data_type, values):
    return [
        f"struct_update(measurements, {field} := ({value})::{data_type})"
        for value in values
    ]


# Table name -> (unique key, {column: SQL expressions substituted into a subset of rows}).
CORRUPTION_RULES = {
    "sensor_readings": (
        "reading_id",
        {
            "reading_id": ["-reading_id", "9223372036854775807 - reading_id"],
            "sensor_id": ["NULL", *texts("", "a/b=c")],
            "ts": ["NULL", *EDGE_CASE_TIMESTAMPS],
            "measurements": [
                *build_measurement_variants(
                    "vehicle_count", "INTEGER", [2**31 - 1, -(2**31), "NULL"]
                ),
                *build_measurement_variants(
                    "avg_speed_kmh", "DOUBLE", [*EDGE_CASE_NUMBERS, 0, 250, 1e-300]
                ),
            ],
        },
    ),
    "topic_messages": (
        "message_id",
        {
            "payload": [
                "payload || 'x'",
                "payload || payload",
                "'[' || payload || ']'",
                "' ' || payload || chr(10)",
                "replace(payload, '2025-', '0001-')",
                """replace(payload, 'Z"', '.123456789+14:00"')""",
                """replace(payload, '{"', '{"fault":"a","values":[],"')""",
                *build_payload_variants("_id", '{"a":1}', "true"),
                *build_payload_variants("lat", "true", "[1]"),
                *build_payload_variants("location", 5),
                *build_payload_variants("vehicle_count", 3.0),
                *build_payload_variants("speed_kmh", "1e1", '"NaN"', '""'),
            ]
        },
    ),
    "intersections": (
        "sensor_id",
        {"zone_id": texts("", "UNKNOWN"), "speed_limit_kmh": [0, -5], "lat": ["'nan'"]},
    ),
    "weather_reports": (
        "report_id",
        {
            "ts": EDGE_CASE_TIMESTAMPS,
            "temp_c": EDGE_CASE_NUMBERS,
            "rain_mm": EDGE_CASE_NUMBERS,
        },
    ),
    "incident_reports": (
        "incident_id, revision",
        {
            "zone_id": texts("", "UNKNOWN"),
            "starts_at": EDGE_CASE_TIMESTAMPS,
            "ends_at": EDGE_CASE_TIMESTAMPS,
        },
    ),
    "pm10_lines": (
        "line_id",
        {
            "line": texts(
                "a,0001-01-01,60",
                "a,1582-10-10,60",
                "a,9999-12-31,+60.0",
                " ,2024-01-01,60",
                "a,2024-01-01,60.",
                "a,2024-01-01,60,",
                '"a",2024-02-29,-0',
            )
        },
    ),
    "integer_lines": (
        "line_id",
        {"line": texts(2**63 - 1, -(2**63), 2**63, "5\n", "+-1", "0" * 4_000 + "7")},
    ),
    "shop_file_lines": (
        "line_id",
        {
            "line": texts(
                ",,,,",
                "1,a,b,1e309,1",
                '"1",a,Elettronica,"5","2"',
                "{}",
                '{"cliente":""}',
                '{"importo":true}',
                '{"importo":""}',
                '{"ordine_id":9223372036854775808}',
                '{"stato":["Completato"]}',
                '{"stato":"Completato","x":[1],"importo":1e2}',
            )
        },
    ),
    "matrix_elements": (
        "element_id",
        {
            "kind": texts("Matrix"),
            "i": [-5, 2**63 - 1],
            "j": [0, 1 - 2**63],
            "val": EDGE_CASE_NUMBERS,
        },
    ),
    "employees": (
        "employee_id",
        {
            "nome": texts("", "\r", '"'),
            # These two values sort in opposite orders by code point and by UTF-16 code unit.
            "dipartimento": texts("￿", "\U0001f600"),
            "stipendio": EDGE_CASE_NUMBERS,
        },
    ),
    "churn_customers": (
        "customer_id",
        {
            "customer_id": ["-customer_id"],
            "reddito": ["NULL", 9 * 10**18],
            "churn": [2],
        },
    ),
    "house_listings": (
        "house_id",
        {"distanza_centro_km": EDGE_CASE_NUMBERS, "prezzo": [-1, 0]},
    ),
}


def write_corrupted_copy(data_dir, target_dir):
    """Copy every table to ``target_dir``, replacing about a third of the values in selected columns."""
    for table, (key, columns) in CORRUPTION_RULES.items():
        replacements = ", ".join(
            _build_corruption_sql(key, column, values)
            for column, values in columns.items()
        )
        query = (
            f"SELECT * REPLACE ({replacements}) FROM '{table_path(data_dir, table)}'"
        )
        duckdb.sql(
            f"COPY ({query} ORDER BY hash({key})) TO '{table_path(target_dir, table)}'"
        )
    return target_dir


def _build_corruption_sql(key, column, values):
    cases = " ".join(
        f"WHEN {bucket} THEN {value}" for bucket, value in enumerate(values)
    )
    return f"CASE hash({key}, '{column}') % {3 * len(values)} {cases} ELSE {column} END AS {column}"
