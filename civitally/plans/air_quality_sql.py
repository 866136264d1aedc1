"""DuckDB reference queries for the PM10 jobs."""

from civitally.plans.inputs_sql import PM10_READINGS

PM10_LOAD = f"WITH {PM10_READINGS} SELECT * FROM pm10_readings"

PM10_DAYS_OVER_LIMIT = f"""WITH {PM10_READINGS}
SELECT sensor_id, count(DISTINCT reading_date) AS days_over
FROM pm10_readings WHERE pm10 > 50 GROUP BY sensor_id"""

PM10_READINGS_OVER_LIMIT = f"""WITH {PM10_READINGS}
SELECT sensor_id, count(*) AS readings_over FROM pm10_readings WHERE pm10 > 50 GROUP BY sensor_id"""

PM10_WORST_SENSORS_BY_YEAR = f"""WITH {PM10_READINGS}
SELECT *, (rank() OVER (PARTITION BY reading_year ORDER BY days_over DESC))::INTEGER AS sensor_rank
FROM (SELECT year(reading_date)::INTEGER AS reading_year, sensor_id,
             count(DISTINCT reading_date) AS days_over
      FROM pm10_readings WHERE pm10 > 50 GROUP BY ALL)
QUALIFY sensor_rank <= 10"""
