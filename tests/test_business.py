"""Reporting job tests on small files. All people, orders and malformed lines are synthetic."""

import math

import pytest

from civitally.plans import business
from tests.support import assert_same_rows, rows

PRODUCTS_CSV = '''\
id,prodotto,categoria,prezzo,quantita
1,"Cable, 2 m",Elettronica,99.99,3
1,"Panel 15""",Elettronica,100,-2
,,elettronica ,,
2, Lamp,,1e1,2147483647

3,Desk,Mobili,5,2147483648
4,Desk,Mobili,NaN,1
5,Desk,Mobili,5
6,Desk,Mobili,5,1,x
'''
ORDERS_JSONL = """\
{"cliente": "Ca\\u00f2", "ordine_id": 3000000001, "importo": 99.99, "stato": "Completato"}
{"stato": "Completato", "importo": 100, "urgente": true}
{"stato": "Completato", "importo": 300.0, "lotto": 123456789012345678901234567890}
{"stato": "Completato", "importo": null, "vuoto": null}
{"stato": "completato", "importo": -1}
{"stato": "Completato", "importo": "12"}
{"cliente": 5}
{"ordine_id": 1.0}
{"cliente": "cut
"""
EMPLOYEES = [
    (5, "Ada", "One", 29, "IT", 2800.0),
    (4, "Bo", "Two", 30, "IT", 2800.5),
    (3, "Cy", None, 0, "it", 2600.5),
    (2, "Di", "Four", None, None, 9000.0),
    (1, "Ed", "Five", 20, "Unpaid", None),
]


@pytest.fixture
def shop(folder):
    folder.add_text_file("shop_file_lines", "products_0.csv", PRODUCTS_CSV)
    folder.add_text_file("shop_file_lines", "orders_0.json", ORDERS_JSONL)
    folder.add("employees", EMPLOYEES)
    return folder.path


def test_products_are_parsed_or_quarantined(spark, shop, output):
    assert_same_rows(
        business.products_csv_load(spark, shop, output),
        [
            (1, "Cable, 2 m", "Elettronica", 99.99, 3),
            (1, 'Panel 15"', "Elettronica", 100.0, -2),
            (None, None, "elettronica ", None, None),
            (2, " Lamp", None, 10.0, 2**31 - 1),
        ],
    )
    rejected_df = spark.read.parquet(f"{output}/products_rejected").select("line")
    assert_same_rows(rejected_df, [(line,) for line in PRODUCTS_CSV.splitlines()[-4:]])


def test_orders_with_type_mismatches_are_quarantined(spark, shop, output):
    orders = rows(business.orders_json_load(spark, shop, output))
    assert len(orders) == 5
    assert ("Caò", 99.99, 3_000_000_001, "Completato") in orders
    assert spark.read.parquet(f"{output}/clean_orders_rejected").count() == 4


def test_order_size_bounds(spark, shop):
    sizes_df = business.completed_order_sizes(spark, shop).select(
        "importo", "tipo_ordine"
    )
    assert dict(rows(sizes_df)) == {
        99.99: "Piccolo",
        100: "Medio",
        300: "Medio",
        None: "Grande",
    }


def test_inferred_types_fit_every_value(spark, shop):
    product_types = ["integer", "string", "string", "string", "integer"]
    order_types = {
        "cliente": "string",
        "importo": "string",
        "lotto": "integer",
        "ordine_id": "double",
        "stato": "string",
        "urgente": "boolean",
        "vuoto": "string",
    }
    schemas = {
        "products": zip(PRODUCTS_CSV.split()[0].split(","), product_types),
        "orders": order_types.items(),
    }
    assert_same_rows(
        business.shop_schema_inference(spark, shop),
        [
            (source, name, ordinal, data_type)
            for source, fields in schemas.items()
            for ordinal, (name, data_type) in enumerate(fields, 1)
        ],
    )


def test_schema_inference_uses_header_from_first_file(spark, folder):
    folder.add_text_file(
        "shop_file_lines", "b.csv", 'n,"x,y",flag,none\n2,1e3,false,\n'
    )
    folder.add_text_file(
        "shop_file_lines", "a.csv", 'n,"x,y",flag,none\n1,2,true,\ntext,text\n'
    )
    inferred_df = business.shop_schema_inference(spark, folder.path).orderBy("ordinal")
    assert rows(inferred_df.select("column_name", "data_type")) == [
        ("n", "integer"),
        ("x,y", "double"),
        ("flag", "boolean"),
        ("none", "string"),
    ]


def test_duplicate_nested_key_does_not_drop_columns(spark, folder):
    line = r'{"a \"b\"": "1", "n": 1, "x": 1.5, "ok": true, "no": null, "rare": {"k": 1, "k": 2}}'
    folder.add_text_file("shop_file_lines", "orders.json", line)
    inferred_df = business.shop_schema_inference(spark, folder.path).select(
        "column_name", "data_type"
    )
    string_columns = dict.fromkeys(['a "b"', "no", "rare"], "string")
    assert dict(rows(inferred_df)) == {
        "n": "integer",
        "x": "double",
        "ok": "boolean",
        **string_columns,
    }


def test_employee_thresholds_are_exclusive_and_nan_sorts_highest(spark, shop, folder):
    new_employees = [
        (6, "Fi", "Six", 25, "IT", math.nan),
        (7, "Gil", "Low", 25, "IT", 1.0),
    ]
    folder.add("employees", new_employees)
    young_earners = business.young_high_earners(spark, shop).collect()
    assert [row.nome for row in young_earners] == ["Fi", "Ada", "Cy"]
    exported = business.it_high_earners_export(spark, shop).collect()
    assert {row.nome for row in exported} == {"Bo", "Fi"}
    departments = business.well_paid_departments(spark, shop).collect()
    assert [row.dipartimento for row in departments] == ["IT", None]


def test_report_run_overwrites_output_and_registers_views(spark, shop, output):
    first_run = rows(business.business_report_run(spark, shop, output))
    assert_same_rows(business.business_report_run(spark, shop, output), first_run)
    assert len(first_run) == 12
    assert dict(first_run)["cheap_electronics"] == 1
    assert spark.read.parquet(f"{output}/reports/products_by_price").count() == 4
    assert spark.read.parquet(f"{output}/source_columns").count() == 6 + 5 + 4
    counts = [
        spark.table(view).count() for view in ("dipendenti", "prodotti", "ordini")
    ]
    assert counts == [5, 4, 5]


def test_ad_hoc_sql_can_query_all_sources(spark, shop):
    statement = """
        SELECT nome, rank() OVER (PARTITION BY dipartimento ORDER BY stipendio DESC),
               (SELECT count(*) FROM ordini WHERE importo BETWEEN 100 AND 300)
        FROM dipendenti
        WHERE dipartimento = 'IT' AND stipendio > (SELECT max(prezzo) FROM prodotti)"""
    result_df = business.business_sql_report(spark, shop, statement=statement)
    assert_same_rows(result_df, [("Bo", 1, 2), ("Ada", 2, 2)])
