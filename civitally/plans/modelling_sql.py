"""DuckDB SQL equivalents of the feature preprocessing jobs."""

from civitally.learning.tasks import CHURN, HOUSES, Task


def _build_standardization_query(task: Task, label_filter: str) -> str:
    finite_filter = " AND ".join(f"isfinite({name}::DOUBLE)" for name in task.features)
    scaled_cols = ", ".join(
        f"""coalesce(({name} - avg({name}) FILTER (side = 'train') OVER ())
            / nullif(stddev_samp({name}) FILTER (side = 'train') OVER (), 0), 0) AS {name}"""
        for name in task.features
    )
    return f"""
SELECT {task.key}, side, {task.target}::DOUBLE AS label, {scaled_cols}
FROM (SELECT *, if(({task.key} % 10 + 10) % 10 < 7, 'train', 'test') AS side
      FROM {task.table} WHERE {label_filter} AND {finite_filter})"""


CHURN_FEATURES_STANDARDIZED = _build_standardization_query(CHURN, "churn IN (0, 1)")

HOUSE_FEATURES_STANDARDIZED = _build_standardization_query(HOUSES, "prezzo IS NOT NULL")

DEPARTMENT_ENCODING = """
WITH categories AS (
    SELECT dipartimento, row_number() OVER (ORDER BY count(*) DESC, dipartimento) - 1 AS number
    FROM employees WHERE dipartimento IS NOT NULL GROUP BY dipartimento
)
SELECT employee_id, dipartimento,
       coalesce(number, (SELECT count(*) FROM categories))::INTEGER AS category_index,
       (SELECT count(*) + 1 FROM categories)::INTEGER AS vector_size
FROM employees LEFT JOIN categories USING (dipartimento)"""
