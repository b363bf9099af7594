"""Streaming jobs over files that arrive one by one, with a stop and restart in between."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopsmith.operators.customers import customer_spending
from shopsmith.operators.sales import region_sales
from shopsmith.plans.shop import Shop
from shopsmith.sources.tables import read_batches, read_table
from shopsmith.streaming import orders as streams


@pytest.fixture
def run(spark, small_dir):
    """Runs a job on orders in one file per year. As if they had been sent
    again, all orders return 400 days later, some of them twice."""

    def start(job, **options):
        source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
        raw = read_table(spark, small_dir, "shop_order")
        again = raw.withColumn("loaded_at", F.expr("loaded_at + interval 400 days"))
        sent = raw.union(again).union(again.where("order_id like '%7'"))
        year = F.least(F.year("loaded_at"), F.lit(2024))
        for stop in ((2019, 2020, 2021), (2022, 2023, 2024)):
            for n in stop:
                sent.where(year == n).coalesce(1).write.parquet(os.path.join(source, str(n)))
            got = job(spark, os.path.join(source, "*"), out, max_files_per_trigger=1, **options)
        return got, out

    return start


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_orders_are_kept_as_they_first_arrived(spark, small_dir, run):
    got, out = run(streams.ingest_order_stream)
    first = Shop(spark, small_dir).orders.withColumn("is_late", streams.is_late())
    assert rows(got) == rows(first.select(got.columns))
    assert rows(read_batches(spark, os.path.join(out, "late"))) == rows(first.where("is_late").select(got.columns))


def test_daily_sales_and_their_late_orders(spark, small_dir, run):
    got, out = run(streams.daily_sales_stream)
    days, late = defaultdict(list), set()
    for o in Shop(spark, small_dir).orders.collect():
        if o.create_date is None or o.loaded_at - o.create_date > streams.DEFAULT_LATE_AFTER:
            late.add(o.order_id)
        else:
            days[o.create_date.date()].append(o.total)
    assert {r.day: (r.orders, r.revenue) for r in got.collect()} == {
        day: (len(totals), sum(t for t in totals if t is not None) if any(t is not None for t in totals) else None) for day, totals in days.items()
    }
    held = [r.order_id for r in read_batches(spark, os.path.join(out, "late")).collect()]
    assert late and sorted(held) == sorted(late)


def test_region_sales(spark, small_dir, run):
    got, _ = run(streams.region_sales_stream)
    expected = region_sales(Shop(spark, small_dir).clean_orders)
    assert rows(got) == rows(expected.select("region", "orders", F.col("revenue").cast("decimal(28,2)")))


@pytest.mark.parametrize("merge_every", [2, 20])
def test_partner_spending(spark, small_dir, run, monkeypatch, merge_every):
    monkeypatch.setattr(streams, "MERGE_EVERY", merge_every)
    got, _ = run(streams.incremental_customer_spending)
    assert rows(got) == rows(customer_spending(Shop(spark, small_dir).orders).select(got.columns))


def test_lines_of_unknown_products(spark, small_dir):
    source, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    lines, product = read_table(spark, small_dir, "order_detail"), Shop(spark, small_dir).product
    lines.write.parquet(os.path.join(source, "lines"))
    got = streams.enriched_lines_stream(spark, os.path.join(source, "*"), product, out)
    names = {p.product_id: (p.product_name, p.category) for p in product.collect()}
    stored = lines.collect()
    assert rows(got) == sorted(((*r, *names.get(r.product_id, (None, None))) for r in stored), key=repr)
    unknown = read_batches(spark, os.path.join(out, "unknown_products")).collect()
    assert sorted(r.product_id for r in unknown) == sorted(r.product_id for r in stored if r.product_id and r.product_id not in names) != []


def test_state_holds_only_what_a_job_uses(spark, small_dir, monkeypatch):
    held = []
    monkeypatch.setattr(streams, "_run", lambda stream, on_batch, checkpoint: held.append(set(stream.columns)))
    monkeypatch.setattr(streams, "read_batches", lambda spark, root: spark.createDataFrame([], "region string, orders long, revenue decimal(28,2)"))
    monkeypatch.setattr(streams, "last_batch", lambda spark, root: None)
    for job in (streams.region_sales_stream, streams.customer_spending_stream):
        job(spark, small_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert held == [
        {"order_id", "shipping_province_city", "total", "loaded_at"},
        {"order_id", "partner_id", "create_date", "total", "loaded_at"},
    ]


def test_state_is_split_by_cores_not_by_shuffle_partitions(spark, small_dir):
    source, checkpoint = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    read_table(spark, small_dir, "shop_order").write.parquet(os.path.join(source, "orders"))
    stream = streams.first_arrivals(streams.read_stream(spark, os.path.join(source, "*"), "shop_order"))
    parts, usual = [], spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "77")
    try:
        streams._run(stream, lambda batch, _: parts.append((batch.count() > 0, batch.rdd.getNumPartitions())), checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert parts[0] == (True, streams.STATES_PER_CORE * spark.sparkContext.defaultParallelism)
