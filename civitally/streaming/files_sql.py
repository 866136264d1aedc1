"""DuckDB SQL for the final results of the text file streams."""

from civitally.plans.air_quality_sql import PM10_DAYS_OVER_LIMIT
from civitally.plans.inputs_sql import INTEGERS

INTEGER_SUMMARY_STREAM = f"""WITH {INTEGERS}
SELECT count(n) AS integers, count(*) - count(n) AS bad_lines, max(n) AS max_value,
       avg(n) AS mean_value, count(DISTINCT n) AS distinct_count
FROM integers"""

PM10_DAYS_OVER_LIMIT_STREAM = PM10_DAYS_OVER_LIMIT
