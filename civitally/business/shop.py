"""Reports on products and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.ordering import sort_with_salt, with_row_number

# The shop's Italian labels for electronics, completed, small, medium and large.
ELECTRONICS = "Elettronica"
COMPLETED = "Completato"
SMALL = "Piccolo"
MEDIUM = "Medio"
LARGE = "Grande"

LOW_PRICE = 100.0
MEDIUM_ORDER_RANGE = (100, 300)

# Spark SQL query for customers whose completed order total exceeds the per-customer average.
BEST_CUSTOMERS = f"""
WITH customers AS (
    SELECT cliente, count(*) AS num_ordini, sum(importo) AS importo_totale
    FROM ordini
    WHERE stato = '{COMPLETED}' AND cliente IS NOT NULL
    GROUP BY cliente
)
SELECT * FROM customers
WHERE importo_totale > (SELECT avg(importo_totale) FROM customers)
ORDER BY importo_totale DESC, cliente"""


def category_statistics(products: DataFrame) -> DataFrame:
    """Compute the product count, mean price and total stock per category."""
    return products.groupBy("categoria").agg(
        F.count("*").alias("num_prodotti"),
        F.avg("prezzo").alias("prezzo_medio"),
        F.sum("quantita").alias("quantita_totale"),
    )


def cheap_products(
    products: DataFrame, category: str = ELECTRONICS, below: float = LOW_PRICE
) -> DataFrame:
    """Return the products in ``category`` priced below a threshold."""
    filtered = products.filter(
        (F.col("categoria") == category) & (F.col("prezzo") < below)
    )
    return filtered.select("prodotto", "prezzo", "quantita")


def above_average_price(products: DataFrame) -> DataFrame:
    """Return the products priced above the overall mean, sorted by descending price."""
    mean_price = products.agg(F.avg("prezzo")).scalar()
    filtered = products.filter(F.col("prezzo") > mean_price)
    return sort_with_salt(
        filtered.select("prodotto", "categoria", "prezzo"), F.desc("prezzo")
    )


def by_price(products: DataFrame) -> DataFrame:
    """Assign each product a row number by descending price."""
    tie_breakers = [name for name in products.columns if name != "prezzo"]
    return with_row_number(products, [F.desc("prezzo"), *tie_breakers], "sort_position")


def completed_order_sizes(orders: DataFrame) -> DataFrame:
    """Classify completed orders by size. Orders with a null amount are classified as large."""
    amount, (lower, upper) = F.col("importo"), MEDIUM_ORDER_RANGE
    size = F.when(amount < lower, SMALL).when(amount <= upper, MEDIUM).otherwise(LARGE)
    completed = orders.filter(F.col("stato") == COMPLETED)
    return completed.select(
        "cliente", "ordine_id", "importo", "stato", size.alias("tipo_ordine")
    )
