"""DuckDB SQL equivalents of the integer jobs."""

from civitally.plans.inputs_sql import INTEGERS

INTEGER_MAX = f"""WITH {INTEGERS}
SELECT max(n) AS max_value, count(*) - count(n) AS bad_lines FROM integers"""

INTEGER_MEAN = f"""WITH {INTEGERS}
SELECT count(n) AS integers, sum(n)::DECIMAL(38, 0) AS total, avg(n) AS mean_value FROM integers"""

INTEGER_DISTINCT = (
    f"WITH {INTEGERS} SELECT DISTINCT n FROM integers WHERE n IS NOT NULL"
)

INTEGER_DISTINCT_COUNT = (
    f"WITH {INTEGERS} SELECT count(DISTINCT n) AS distinct_count FROM integers"
)
