"""DuckDB reference queries for the reporting jobs."""

from civitally.plans.inputs_sql import ORDERS, PRODUCTS

PRODUCTS_CSV_LOAD = f"WITH {PRODUCTS} FROM products"

ORDERS_JSON_LOAD = f"WITH {ORDERS} FROM shop_orders"

IT_HIGH_EARNERS_EXPORT = """
SELECT nome, cognome, stipendio FROM employees WHERE dipartimento = 'IT' AND stipendio > 2800"""

DEPARTMENT_SALARY_STATS = """
SELECT dipartimento, count(*) AS num_dipendenti, avg(stipendio) AS stipendio_medio,
       max(stipendio) AS stipendio_max, min(stipendio) AS stipendio_min,
       sum(stipendio) AS totale_stipendi
FROM employees GROUP BY ALL"""

WELL_PAID_DEPARTMENTS = f"""
SELECT dipartimento, num_dipendenti, round(d.stipendio_medio, 2) AS stipendio_medio,
       stipendio_max AS max_stipendio, stipendio_min AS min_stipendio
FROM ({DEPARTMENT_SALARY_STATS}) d WHERE d.stipendio_medio > 2800"""

YOUNG_HIGH_EARNERS = """
SELECT nome, cognome, eta, stipendio FROM employees WHERE eta < 30 AND stipendio > 2600"""

DEPARTMENT_SALARY_RANK = """
SELECT employee_id, nome, dipartimento, stipendio, rank() OVER best_paid_first AS rank_stipendio
FROM employees
WINDOW best_paid_first AS (PARTITION BY dipartimento ORDER BY stipendio DESC NULLS LAST)"""

EMPLOYEES_BY_SALARY = """
SELECT row_number() OVER (ORDER BY stipendio NULLS FIRST, employee_id) AS sort_position,
       employee_id, nome, cognome, stipendio
FROM employees"""

EMPLOYEES_BY_DEPARTMENT_SALARY = """
SELECT row_number() OVER (ORDER BY dipartimento NULLS FIRST, stipendio DESC NULLS LAST, employee_id)
           AS sort_position,
       employee_id, nome, dipartimento, stipendio
FROM employees"""

SALARY_PREVIEW = (
    "SELECT employee_id, nome, stipendio FROM employees ORDER BY employee_id LIMIT 5"
)

CATEGORY_PRODUCT_STATS = f"""WITH {PRODUCTS}
SELECT categoria, count(*) AS num_prodotti, avg(prezzo) AS prezzo_medio,
       sum(quantita)::BIGINT AS quantita_totale
FROM products GROUP BY ALL"""

CHEAP_ELECTRONICS = f"""WITH {PRODUCTS}
SELECT prodotto, prezzo, quantita FROM products WHERE categoria = 'Elettronica' AND prezzo < 100"""

PRODUCTS_ABOVE_AVERAGE_PRICE = f"""WITH {PRODUCTS}
SELECT prodotto, categoria, prezzo FROM products QUALIFY prezzo > avg(prezzo) OVER ()"""

PRODUCTS_BY_PRICE = f"""WITH {PRODUCTS}
SELECT row_number() OVER (ORDER BY prezzo DESC NULLS LAST, id NULLS FIRST, prodotto NULLS FIRST,
                                   categoria NULLS FIRST, quantita NULLS FIRST) AS sort_position, *
FROM products"""

COMPLETED_ORDER_SIZES = f"""WITH {ORDERS}
SELECT cliente, ordine_id, importo, stato,
       if(importo < 100, 'Piccolo', if(importo <= 300, 'Medio', 'Grande')) AS tipo_ordine
FROM shop_orders WHERE stato = 'Completato'"""

BUSINESS_REPORT_RUN = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS row_count FROM ({query})"
    for report, query in {
        "department_salary_stats": DEPARTMENT_SALARY_STATS,
        "well_paid_departments": WELL_PAID_DEPARTMENTS,
        "it_high_earners_export": IT_HIGH_EARNERS_EXPORT,
        "young_high_earners": YOUNG_HIGH_EARNERS,
        "department_salary_rank": DEPARTMENT_SALARY_RANK,
        "employees_by_salary": EMPLOYEES_BY_SALARY,
        "employees_by_department_salary": EMPLOYEES_BY_DEPARTMENT_SALARY,
        "category_product_stats": CATEGORY_PRODUCT_STATS,
        "cheap_electronics": CHEAP_ELECTRONICS,
        "products_above_average_price": PRODUCTS_ABOVE_AVERAGE_PRICE,
        "products_by_price": PRODUCTS_BY_PRICE,
        "completed_order_sizes": COMPLETED_ORDER_SIZES,
    }.items()
)

BUSINESS_SQL_REPORT = f"""WITH {ORDERS}
SELECT cliente, count(*) AS num_ordini, sum(importo) AS importo_totale
FROM shop_orders WHERE stato = 'Completato' AND cliente IS NOT NULL
GROUP BY cliente QUALIFY importo_totale > avg(importo_totale) OVER ()"""
