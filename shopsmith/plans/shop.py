"""The shop tables of one run, in their raw and deduplicated forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopsmith.operators.address import clean_shipping_address
from shopsmith.operators.dedupe import dedupe_lines_by_order, dedupe_order_details, dedupe_partner_info, dedupe_shop_orders
from shopsmith.sources.checkpoints import materialize_table
from shopsmith.sources.tables import SHOP_TABLES, read_table


class Shop:
    """Lazy access to the shop tables under ``tables_dir``.

    Raw tables are read with their declared schemas; the deduplicated forms
    are the inputs of every report (first arrival per order, distinct lines,
    distinct partner records).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialized: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.materialized = materialized

    def _keep(self, df: DataFrame) -> DataFrame:
        """With ``materialized``, write the deduplicated orders once to the
        checkpoint folder (as Parquet), for jobs that use them several times."""
        return materialize_table(df) if self.materialized else df

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in SHOP_TABLES}

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(dedupe_shop_orders(self.raw("shop_order")))

    @cached_property
    def clean_orders(self) -> DataFrame:
        """Deduplicated orders with proper-cased shipping addresses."""
        return clean_shipping_address(self.orders)

    @cached_property
    def lines(self) -> DataFrame:
        return dedupe_order_details(self.raw("order_detail"))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Distinct lines for joins with orders; those without an order id are left out."""
        return dedupe_lines_by_order(self.raw("order_detail"))

    @cached_property
    def line_count(self) -> int:
        return self.raw("order_detail").count()

    @cached_property
    def most_rows(self) -> int:
        """Rows of the largest table."""
        return max(self.line_count, *(self.raw(n).count() for n in SHOP_TABLES if n != "order_detail"))

    @cached_property
    def info(self) -> DataFrame:
        return dedupe_partner_info(self.raw("partner_info"))

    @cached_property
    def partner(self) -> DataFrame:
        return self.raw("partner")

    @cached_property
    def product(self) -> DataFrame:
        return self.raw("product")

    @cached_property
    def fixes(self) -> DataFrame:
        return self.raw("record_fixes")
