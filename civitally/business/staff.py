"""Reports on employees.

Column names match the source system: ``nome`` and ``cognome`` (first and last name), ``eta``
(age), ``dipartimento`` (department) and ``stipendio`` (monthly salary).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.ordering import (
    sort_with_salt,
    with_descending_rank,
    with_row_number,
)

HIGH_SALARY = 2800.0
HIGH_JUNIOR_SALARY = 2600.0
JUNIOR_BELOW_AGE = 30


def salary_statistics(employees: DataFrame) -> DataFrame:
    """Compute the headcount and the mean, maximum, minimum and total salary per department."""
    return employees.groupBy("dipartimento").agg(
        F.count("*").alias("num_dipendenti"),
        F.avg("stipendio").alias("stipendio_medio"),
        F.max("stipendio").alias("stipendio_max"),
        F.min("stipendio").alias("stipendio_min"),
        F.sum("stipendio").alias("totale_stipendi"),
    )


def well_paid_departments(
    employees: DataFrame, above: float = HIGH_SALARY
) -> DataFrame:
    """Return the departments whose unrounded mean salary exceeds a threshold, highest first."""
    filtered = salary_statistics(employees).filter(F.col("stipendio_medio") > above)
    return filtered.select(
        "dipartimento",
        "num_dipendenti",
        F.round("stipendio_medio", 2).alias("stipendio_medio"),
        F.col("stipendio_max").alias("max_stipendio"),
        F.col("stipendio_min").alias("min_stipendio"),
    ).orderBy(F.desc("stipendio_medio"))


def high_earners(
    employees: DataFrame, department: str = "IT", above: float = HIGH_SALARY
) -> DataFrame:
    """Return the employees in ``department`` whose salary exceeds a threshold."""
    filtered = employees.filter(
        (F.col("dipartimento") == department) & _earns_more_than(above)
    )
    return filtered.select("nome", "cognome", "stipendio")


def young_high_earners(
    employees: DataFrame,
    below_age: int = JUNIOR_BELOW_AGE,
    above: float = HIGH_JUNIOR_SALARY,
) -> DataFrame:
    """Return the employees under ``below_age`` whose salary exceeds a threshold, highest first."""
    filtered = employees.filter((F.col("eta") < below_age) & _earns_more_than(above))
    return sort_with_salt(
        filtered.select("nome", "cognome", "eta", "stipendio"), F.desc("stipendio")
    )


def salary_ranks(employees: DataFrame) -> DataFrame:
    """Rank employees by descending salary per department. Ties share a rank and leave gaps."""
    salaries = employees.select("employee_id", "nome", "dipartimento", "stipendio")
    return with_descending_rank(
        salaries, ["dipartimento"], "stipendio", "rank_stipendio"
    )


def by_salary(employees: DataFrame) -> DataFrame:
    """Assign each employee a row number by ascending salary."""
    salaries = employees.select("employee_id", "nome", "cognome", "stipendio")
    return with_row_number(salaries, ["stipendio", "employee_id"], "sort_position")


def by_department(employees: DataFrame) -> DataFrame:
    """Assign each employee a global row number, ordered by department then descending salary."""
    salaries = employees.select("employee_id", "nome", "dipartimento", "stipendio")
    sort_keys = ["dipartimento", F.desc("stipendio"), "employee_id"]
    return with_row_number(salaries, sort_keys, "sort_position")


def _earns_more_than(threshold: float) -> Column:
    # Spark sorts NaN above every number, but Parquet statistics exclude it. Without the isnan
    # check, predicate pushdown would skip files whose only match is a NaN.
    return (F.col("stipendio") > threshold) | F.isnan("stipendio")
