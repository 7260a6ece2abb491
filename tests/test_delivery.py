"""Delivery folders of CSV files; all files are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from orderlake import jobs
from orderlake.schemas import DAILY_ORDERS, INVENTORY, PRODUCTS
from orderlake.plans import export
from orderlake.sources.stored import read_clean_table

FILES = {
    "products.csv": 'price,product_name,product_id,category\n9.50," Mug, ""large""\nblue ",1,Home\n3.00,Pen,2,\n',
    "inventory.csv": "product_id,warehouse_id,stock_on_hand,last_restock_date\n1,W1,5,2025-01-31\n2, w2,,\n",
    "orders_raw.csv": 'order_id,status,order_date,category,quantity,unit_price\n1,Returned,20250101,Home,2,4.00\n2,completed,2025-01-02,"",3,1.50\n',
    # Another order of columns, one column more, and text with a line break.
    "orders_20250101.csv": 'note,qty,order_id,order_date,product_id,unit_price,user_id,order_status\nx,2,10,20250101,1,9.00,7,completed\n'
                           ',1,11,2025-01-01 10:00:00,2,2.00,,returned\n,1,12,20250102,3,5.00,8,"on\nhold"\n,1,13,,1,1.00,8,cancelled\n',
    "orders_20250102.csv": "order_id,order_date,product_id,qty,unit_price,user_id,order_status\n20,31/10/2025,1,1,9.00,7,completed\n21,20250102,1,1,9.00,7,completed\n",
    "orders_20250103.csv": "order_id,order_date,product_id,qty,unit_price,user_id,order_status\n30,20250103,1,many,9.00,7,completed\n",
    "orders_20250104.csv": "order_id,order_date,product_id,qty,unit_price,user_id,order_status\n",
    "orders_20250105.csv": "order_id,order_date,product_id,qty\n50,20250105,1,1\n",
    "orders_20250106.csv": "order_id,order_date,product_id,qty,unit_price,user_id,order_status\r\n60,20250106,2,4,,7,completed\r\n60,20250106,2,4,0.25,7,completed\r\n",
    "orders_draft.csv": "anything\n",
    "readme.txt": "not a table\n",
}


def deliver(folder, names=None) -> str:
    folder.mkdir(exist_ok=True)
    for name in names or FILES:
        (folder / name).write_text(FILES[name], newline="")
    return str(folder)


def test_every_file_of_a_delivery_is_loaded_or_rejected_by_itself(spark, tmp_path):
    folder, warehouse = deliver(tmp_path / "in"), str(tmp_path / "wh")
    report = {tuple(row) for row in jobs.load_csv_folder(spark, folder, warehouse=warehouse).collect()}
    assert report == {
        ("products.csv", 2, True, 2, None), ("inventory.csv", 2, True, 2, None), ("orders_raw.csv", 2, True, 2, Decimal("4.50")),
        ("orders_20250101.csv", 4, True, 3, Decimal("23.00")), ("orders_20250102.csv", 2, False, 0, Decimal("0.00")),
        ("orders_20250103.csv", 1, False, 0, Decimal("0.00")), ("orders_20250104.csv", 0, True, 0, Decimal("0.00")),
        ("orders_20250105.csv", 2, False, 0, Decimal("0.00")), ("orders_20250106.csv", 2, True, 2, Decimal("1.00"))}
    stored = lambda: sorted(map(str, [*read_clean_table(spark, f"{warehouse}/clean_orders", with_file=True).collect(),
                                      *(row for name in ("products", "inventory", "clean_raw_orders") for row in spark.read.parquet(f"{warehouse}/{name}").collect())]))
    first = stored()
    clean = {row["order_id"]: row for row in read_clean_table(spark, f"{warehouse}/clean_orders").collect()}
    assert clean[10]["name"] == ' Mug, "large"\nblue ' and clean[12]["order_status"] == "on\nhold" and clean[11]["customer_id"] is None
    assert {tuple(row) for row in jobs.load_csv_folder(spark, folder, warehouse=warehouse).collect()} == report
    assert stored() == first


def test_a_bad_catalogue_leaves_the_stored_one(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    jobs.load_csv_folder(spark, deliver(tmp_path / "first", ["products.csv"]), warehouse=warehouse)
    second = tmp_path / "second"
    deliver(second, ["orders_20250106.csv"])
    (second / "products.csv").write_text("product_id,product_name,category,price\n1,Cup,Home,cheap\n")
    report = {row["file_name"]: row for row in jobs.load_csv_folder(spark, str(second), warehouse=warehouse).collect()}
    assert not report["products.csv"]["accepted"] and report["products.csv"]["stored_rows"] == 0
    assert {row["name"] for row in read_clean_table(spark, f"{warehouse}/clean_orders").collect()} == {"Pen"}


def test_a_folder_without_files_of_the_shop(spark, tmp_path):
    assert jobs.load_csv_folder(spark, deliver(tmp_path / "in", ["readme.txt", "orders_draft.csv"]), warehouse=str(tmp_path / "wh")).collect() == []


def test_exported_order_text_with_line_breaks_is_read_back(spark, tmp_path):
    line = (1, "20250101", 1, 1, Decimal("1.00"), 1, 'on\nhold, "soon" ', "20250101", None)
    back = export.export_extracted_stage(spark, spark.createDataFrame([], PRODUCTS), spark.createDataFrame([], INVENTORY),
                                         spark.createDataFrame([line], DAILY_ORDERS), str(tmp_path / "out"))
    assert [tuple(row) for row in back.collect()] == [line[:7]]
