"""CSV files from spreadsheets: made-up orders with awkward texts and values."""

import datetime as dt
from decimal import Decimal

import pytest

from shopsmith.sources.csv_exports import read_csv_exports
from shopsmith.sources.tables import SCHEMAS, load_tables

HEADER = "order_id,partner_id,create_date,total,shipping_ward_commune,shipping_province_city,loaded_at"
LOADED = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)


def test_columns_are_found_by_name(spark, tmp_path):
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text(f'{HEADER}\no1,,2024-01-01 00:00:00,10.05,"a ""b"", c\nd"," x\t","2024-01-02 03:04:05.678901"\n', newline="")
    b.write_text(
        "total,order_id,loaded_at,extra,partner_id,create_date,shipping_province_city,shipping_ward_commune\r\n"
        '12x4,o2,2024-01-02 03:04:05.678901,e,p,,"x, y",w\r\n'
        '1.005,o3,2024-01-02 03:04:05.678901,e,p,,x,w\r\n'
        '7,o4,2024-01-02 03:04:05.678901,e,"",,,"é"\r\n',
        newline="",
    )
    rows, rejected = read_csv_exports(spark, [str(tmp_path)], SCHEMAS["shop_order"])
    assert rows.schema == SCHEMAS["shop_order"]
    assert sorted(map(tuple, rows.collect())) == [
        ("o1", None, dt.datetime(2024, 1, 1), Decimal("10.05"), 'a "b", c\nd', " x\t", LOADED),
        ("o4", "", None, Decimal("7.00"), "é", None, LOADED),
    ]
    aside = sorted((r.file.rsplit("/")[-1], r.raw) for r in rejected.collect())
    assert [name for name, _ in aside] == ["b.csv", "b.csv"]
    assert aside[1][1].startswith('12x4,o2,') and '"x, y"' in aside[1][1]


def test_bad_files_are_refused(spark, tmp_path):
    (tmp_path / "partner.csv").write_text("is_supplier,partner_id\n0,p1\n")
    with pytest.raises(ValueError, match="is_customer"):
        load_tables(spark, str(tmp_path), names=("partner",), fmt="csv")


def test_loading_never_changes_or_swaps_values(spark, tmp_path):
    (tmp_path / "partner.csv").write_text("partner_id,is_supplier,is_customer\np1,0,1\n")
    assert tuple(load_tables(spark, str(tmp_path), names=("partner",), fmt="csv")["partner"].first()) == ("p1", 1, 0)
    (tmp_path / "product.csv").write_text("product_id,product_name,category\np1,a\n")
    with pytest.raises(ValueError, match="product"):
        load_tables(spark, str(tmp_path), names=("product",), fmt="csv")
