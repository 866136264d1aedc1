"""Reporting jobs over the employees table and the shop's export folder."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.business import inference, shop, shop_files, staff
from civitally.operators.rows import union_all
from civitally.session import cached, map_concurrently, run_concurrently
from civitally.sources.exports import export_csv, export_json, export_parquet
from civitally.sources.lines import read_lines
from civitally.sources.scratch import materialize, resolve_output_folder
from civitally.sources.tables import describe_columns, read_table

log = logging.getLogger(__name__)

Exporter = Callable[[DataFrame, str], DataFrame]

# Temp view names for employees, products and orders.
EMPLOYEES_VIEW = "dipendenti"
PRODUCTS_VIEW = "prodotti"
ORDERS_VIEW = "ordini"

# Reports in a full run: name -> (source view, transform, exporter).
_REPORTS = {
    "department_salary_stats": (
        EMPLOYEES_VIEW,
        staff.salary_statistics,
        export_parquet,
    ),
    "well_paid_departments": (
        EMPLOYEES_VIEW,
        staff.well_paid_departments,
        export_parquet,
    ),
    "it_high_earners_export": (EMPLOYEES_VIEW, staff.high_earners, export_csv),
    "young_high_earners": (EMPLOYEES_VIEW, staff.young_high_earners, export_parquet),
    "department_salary_rank": (EMPLOYEES_VIEW, staff.salary_ranks, export_parquet),
    "employees_by_salary": (EMPLOYEES_VIEW, staff.by_salary, export_parquet),
    "employees_by_department_salary": (
        EMPLOYEES_VIEW,
        staff.by_department,
        export_parquet,
    ),
    "category_product_stats": (PRODUCTS_VIEW, shop.category_statistics, export_parquet),
    "cheap_electronics": (PRODUCTS_VIEW, shop.cheap_products, export_parquet),
    "products_above_average_price": (
        PRODUCTS_VIEW,
        shop.above_average_price,
        export_parquet,
    ),
    "products_by_price": (PRODUCTS_VIEW, shop.by_price, export_parquet),
    "completed_order_sizes": (ORDERS_VIEW, shop.completed_order_sizes, export_parquet),
}


def business_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three sources once, export every report, and return each report's row count.

    The sources remain registered as temp views, and their schemas are written alongside the
    reports.
    """
    folder = resolve_output_folder(spark, output_dir)
    sources = load_sources(spark, data_dir, folder)
    export_parquet(describe_columns(spark, sources), f"{folder}/source_columns")

    def export_report(name: str) -> DataFrame:
        view, transform, exporter = _REPORTS[name]
        exported = exporter(transform(sources[view]), f"{folder}/reports/{name}")
        return exported.agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )

    return union_all(map_concurrently(spark, export_report, _REPORTS))


def business_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = shop.BEST_CUSTOMERS,
) -> DataFrame:
    """Load the three sources and run a SQL statement, by default the best-customers query.

    Employees, products and orders are available as the views ``dipendenti``, ``prodotti`` and
    ``ordini``.
    """
    load_sources(spark, data_dir, resolve_output_folder(spark, output_dir))
    return spark.sql(statement)


def load_sources(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Load products and orders into ``folder``, read employees, and register all as temp views."""
    lines = _read_shop_lines(spark, data_dir)
    products, orders = run_concurrently(
        spark,
        lambda: _export_with_quarantine(
            shop_files.parse_products(lines), f"{folder}/products", export_parquet
        ),
        lambda: _export_with_quarantine(
            shop_files.parse_orders(lines), f"{folder}/orders", export_parquet
        ),
    )
    employees = _read_employees(spark, data_dir)
    sources = {EMPLOYEES_VIEW: employees, PRODUCTS_VIEW: products, ORDERS_VIEW: orders}
    for view, source in sources.items():
        source.createOrReplaceTempView(view)
    return sources


def products_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product files into a typed table and quarantine malformed lines."""
    parsed = shop_files.parse_products(_read_shop_lines(spark, data_dir))
    return _export_with_quarantine(
        parsed, f"{resolve_output_folder(spark, output_dir)}/products", export_parquet
    )


def orders_json_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the order files as clean JSON Lines and quarantine malformed lines."""
    parsed = shop_files.parse_orders(_read_shop_lines(spark, data_dir))
    return _export_with_quarantine(
        parsed, f"{resolve_output_folder(spark, output_dir)}/clean_orders", export_json
    )


def shop_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the product and order files from all their lines."""
    lines = _read_shop_lines(spark, data_dir)
    schemas = {
        "products": inference.infer_csv_columns(shop_files.read_csv_lines(lines)),
        "orders": inference.infer_json_columns(shop_files.read_json_lines(lines)),
    }
    return union_all(
        df.select(F.lit(source).alias("source"), "*") for source, df in schemas.items()
    )


def it_high_earners_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the IT department's high earners as CSV."""
    path = f"{resolve_output_folder(spark, output_dir)}/it_high_earners"
    return export_csv(
        staff.high_earners(_read_employees(spark, data_dir)), path, single_file
    )


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and salary statistics per department."""
    return staff.salary_statistics(_read_employees(spark, data_dir))


def well_paid_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments with a high mean salary, highest first."""
    return staff.well_paid_departments(_read_employees(spark, data_dir))


def young_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return young employees with a high salary, highest first."""
    return staff.young_high_earners(_read_employees(spark, data_dir))


def department_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by salary within each department."""
    return staff.salary_ranks(_read_employees(spark, data_dir))


def employees_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees sorted by ascending salary."""
    return staff.by_salary(_read_employees(spark, data_dir))


def employees_by_department_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees sorted by department, then by descending salary."""
    return staff.by_department(_read_employees(spark, data_dir))


def salary_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` employees' names and salaries, ordered by ID for determinism."""
    salaries = _read_employees(spark, data_dir).select(
        "employee_id", "nome", "stipendio"
    )
    return salaries.orderBy("employee_id").limit(rows)


def category_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, mean price and total stock per category."""
    return shop.category_statistics(_read_products(spark, data_dir))


def cheap_electronics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-priced products in the electronics category."""
    return shop.cheap_products(_read_products(spark, data_dir))


def products_above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the mean, sorted by descending price."""
    # Materialize to avoid reparsing the files for the mean, the range sampling and the sort.
    return shop.above_average_price(materialize(_read_products(spark, data_dir)))


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sorted by descending price."""
    with cached(_read_products(spark, data_dir)) as products:
        return shop.by_price(products)


def completed_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify completed orders as small, medium or large."""
    orders = shop_files.loaded(
        shop_files.parse_orders(_read_shop_lines(spark, data_dir))
    )
    return shop.completed_order_sizes(orders)


def _export_with_quarantine(
    parsed: DataFrame, path: str, exporter: Exporter
) -> DataFrame:
    with cached(parsed):
        malformed = export_parquet(shop_files.rejected(parsed), f"{path}_rejected")
        log.info("Set %d malformed lines aside in %s_rejected", malformed.count(), path)
        return exporter(shop_files.loaded(parsed), path)


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _read_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "shop_file_lines")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_files.loaded(
        shop_files.parse_products(_read_shop_lines(spark, data_dir))
    )
