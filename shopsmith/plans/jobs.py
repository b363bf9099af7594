"""Jobs: each takes a Spark session and the folder holding the shop tables
(``<dir>/<table>.parquet``) and returns the result as a DataFrame.

Jobs that write tables put them under the shared folder named by the
session's ``spark.checkpoint.dir`` (see ``sources.tables.output_root``),
in a sub-folder per job, replacing what an earlier run wrote there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopsmith.functions.dates import AsOf
from shopsmith.functions.sql_functions import PARTNER_CLEANING_QUERY, register_cleaning_functions
from shopsmith.operators import (
    address,
    anonymised,
    approx,
    catalogue,
    cohorts,
    corrections,
    customers,
    demographics,
    models,
    partner_groups,
    partner_history,
    provinces,
    purchase_paths,
    quality,
    recommendations,
    sales,
    similar_names,
    sketches,
    text_cleaning,
)
from shopsmith.plans import pipeline, sales_model
from shopsmith.plans.shop import Shop
from shopsmith.sources.checkpoints import materialize_table
from shopsmith.sources.tables import SHOP_TABLES, output_root, table_path, write_table


def job_dir(spark: SparkSession, job: str) -> str:
    return os.path.join(output_root(spark), "shopsmith", job)


# Sources and profiling


def ingest_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.ingest_shop_tables(spark, tables_dir, job_dir(spark, "ingest_shop_tables"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored columns of the shop tables (also columns that no schema declares)."""
    return quality.table_profile({t: spark.read.parquet(table_path(tables_dir, t)) for t in SHOP_TABLES})


def validate_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_relationships(Shop(spark, tables_dir).raw_tables())


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    return spark.read.parquet(write_table(df, table_path(job_dir(spark, job), name)))


def dedupe_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, Shop(spark, tables_dir).orders, "dedupe_shop_orders", "shop_order")


def dedupe_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_and_read(spark, Shop(spark, tables_dir).lines, "dedupe_order_details", "order_detail")


def dedupe_partner_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shop(spark, tables_dir).info


def partner_quality_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return quality.partner_quality_summary(Shop(spark, tables_dir).info, as_of)


# Birthdays, ages, genders


def birthday_outliers(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return demographics.birthday_outliers(Shop(spark, tables_dir).info, as_of)


def partner_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return demographics.partner_age(Shop(spark, tables_dir).info, as_of)


def average_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return demographics.average_age(demographics.partner_age(Shop(spark, tables_dir).info, as_of))


def impute_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return demographics.impute_age(demographics.partner_age(Shop(spark, tables_dir).info, as_of))


def gender_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.gender_violations(Shop(spark, tables_dir).info)


def gender_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.gender_mode(Shop(spark, tables_dir).info)


def impute_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.impute_gender(Shop(spark, tables_dir).info).select("partner_id", "gender")


# Addresses


def preferred_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.preferred_address(Shop(spark, tables_dir).orders)


def backfill_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return address.backfill_address(shop.info, address.preferred_address(shop.orders)).select(
        "partner_id", "ward_commune", "province_city"
    )


def clean_shipping_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Shop(spark, tables_dir).clean_orders.select("order_id", "shipping_ward_commune", "shipping_province_city")


def canonical_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.canonical_ward(Shop(spark, tables_dir).clean_orders)


def order_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address.order_region(Shop(spark, tables_dir).clean_orders)


# Names and emails


def name_case_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.name_case_audit(Shop(spark, tables_dir).info)


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.clean_names(Shop(spark, tables_dir).info).select("partner_id", "partner_name")


def clean_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.clean_whitespace(Shop(spark, tables_dir).info).select("partner_id", "partner_name")


def email_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.email_audit(Shop(spark, tables_dir).info)


def clean_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.clean_emails(Shop(spark, tables_dir).info).select("partner_id", "email")


def partner_lookup(spark: SparkSession, tables_dir: str, partner_id: str = "P000000009") -> DataFrame:
    return text_cleaning.lookup_by_key(Shop(spark, tables_dir).info, "partner_id", partner_id, ["partner_id", "email"])


def duplicate_partner_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_cleaning.duplicate_partner_candidates(Shop(spark, tables_dir).info)


# Corrections and cleaning runs


def apply_record_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write partner details and order headers with the winning fixes
    applied, plus the fixes naming unknown records; return the applied fixes."""
    shop = Shop(spark, tables_dir, materialized=True)
    out = job_dir(spark, "apply_record_fixes")
    winners = corrections.winning_fixes(shop.fixes)
    tables = {"partner_info": shop.info, "shop_order": shop.orders}
    for t, df in tables.items():
        write_table(corrections.apply_fixes(df, winners, t), table_path(out, t))
    write_table(corrections.unknown_record_fixes(winners, tables), table_path(out, "unknown_record_fixes"))
    applied = corrections.applied_fixes(winners, shop.info, "partner_info").unionByName(
        corrections.applied_fixes(winners, shop.orders, "shop_order")
    )
    return applied


def clean_partner_info(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return pipeline.clean_partner_info(spark, tables_dir, job_dir(spark, "clean_partner_info"), as_of)


def clean_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.clean_shop_orders(spark, tables_dir, job_dir(spark, "clean_shop_orders"))


def publish_report_views(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return pipeline.publish_report_views(spark, tables_dir, job_dir(spark, "publish_report_views"), as_of)


# Customer tables


def customer_clean(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.customer_clean(shop.info, shop.partner, as_of)


def customer_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spending(Shop(spark, tables_dir).orders)


def customer_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_order_frequency(Shop(spark, tables_dir).orders)


def customer_monetary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_monetary(Shop(spark, tables_dir).orders)


def customer_recency(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return customers.customer_recency(Shop(spark, tables_dir).orders, as_of)


def customer_360(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.customer_360(customers.customer_clean(shop.info, shop.partner, as_of), shop.orders, as_of)


def dormant_customers(spark: SparkSession, tables_dir: str, as_of: AsOf = None, days: int = 180) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.dormant_customers(customers.customer_clean(shop.info, shop.partner, as_of), shop.orders, as_of, days)


def age_group_distribution(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.age_group_distribution(customers.customer_clean(shop.info, shop.partner, as_of))


def age_group_spending(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.age_group_spending(customers.customer_clean(shop.info, shop.partner, as_of), shop.orders)


def customer_type_sales(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return customers.customer_type_sales(customers.customer_clean(shop.info, shop.partner, as_of), shop.orders)


def province_customer_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    backfilled = address.backfill_address(shop.info, address.preferred_address(shop.orders))
    return customers.province_customer_counts(customers.customer_clean(backfilled, shop.partner, as_of))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return customers.top_customers(Shop(spark, tables_dir).orders, k)


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_concentration(Shop(spark, tables_dir).orders)


def rfm_segments(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return customers.rfm_segments(Shop(spark, tables_dir).orders, as_of)


# Sales tables


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.product_sales(shop.order_lines, shop.clean_orders, shop.product, shop.line_count)


def sales_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_overview(Shop(spark, tables_dir).orders)


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_trend(Shop(spark, tables_dir).orders)


def best_selling_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.best_selling_products(shop.lines, shop.product, k)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.category_performance(shop.lines, shop.product)


def product_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.product_consistency(shop.order_lines, shop.orders, shop.product)


def product_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.product_monthly_rank(shop.order_lines, shop.orders, shop.product)


def region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.region_sales(Shop(spark, tables_dir).clean_orders)


def region_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.region_monthly_sales(Shop(spark, tables_dir).clean_orders)


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.category_monthly_sales(shop.order_lines, shop.orders, shop.product)


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_weekday(Shop(spark, tables_dir).orders)


def top_products_per_region(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.top_products_per_region(shop.order_lines, shop.clean_orders, shop.product, k)


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.basket_size_stats(shop.order_lines, shop.orders)


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_value_bands(Shop(spark, tables_dir).orders)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.unsold_products(shop.product, shop.raw("order_detail"))


def order_line_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return quality.order_line_mismatch(shop.orders, shop.order_lines)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(Shop(spark, tables_dir).raw("shop_order"))


# Buyer behaviour


def monthly_new_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.monthly_new_returning_customers(Shop(spark, tables_dir).orders)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(Shop(spark, tables_dir).orders)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.repeat_purchase_rate(Shop(spark, tables_dir).orders)


# Approximate answers


def approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(Shop(spark, tables_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(sales.with_region(Shop(spark, tables_dir).clean_orders))


def approx_rfm_segments(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return approx.approx_rfm_segments(Shop(spark, tables_dir).orders, as_of)


def approx_customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_customer_concentration(Shop(spark, tables_dir).orders)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(Shop(spark, tables_dir).lines)


# Models


def rfm_cluster_segments(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return models.rfm_cluster_segments(Shop(spark, tables_dir).orders, as_of)


def churn_propensity(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return models.churn_propensity(Shop(spark, tables_dir).orders, as_of)


def sales_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return models.sales_forecast(Shop(spark, tables_dir).orders, as_of)


def product_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.product_returns(shop.lines, shop.product)


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    shop = Shop(spark, tables_dir)
    return sales.return_rate_by_product(shop.order_lines, shop.orders, shop.product)


def customer_lifetime_value(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    return customers.customer_lifetime_value(Shop(spark, tables_dir).orders, as_of)


def gender_spending(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    shop = Shop(spark, tables_dir)
    clean = customers.customer_clean(demographics.impute_gender(shop.info), shop.partner, as_of)
    return customers.gender_spending(clean, shop.orders)


def reactivated_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.reactivated_customers(Shop(spark, tables_dir).orders)


def sql_cleaning_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner's name and email, cleaned by functions that SQL queries can call."""
    register_cleaning_functions(spark)
    return spark.sql(PARTNER_CLEANING_QUERY, info=Shop(spark, tables_dir).info)


def resolve_duplicate_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master id for partners who share an email or phone number, directly or through others."""
    return partner_groups.resolve_duplicate_partners(Shop(spark, tables_dir).info)


def partner_info_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was on record about each partner at any date."""
    shop = Shop(spark, tables_dir)
    return partner_history.partner_info_history(shop.info, shop.fixes)


def cleaning_change_log(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write every value that the cleaning of partner details changes, for review or undoing."""
    shop = Shop(spark, tables_dir)
    log = partner_history.cleaning_change_log(shop.info, shop.orders, shop.fixes, as_of)
    return _write_and_read(spark, log, "cleaning_change_log", "changes")


def clean_product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue with one spelling per category and missing categories filled."""
    return _write_and_read(spark, catalogue.clean_product_catalogue(Shop(spark, tables_dir).product), "clean_product_catalogue", "product")


def dashboard_sales_model(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write the dashboard's sales lines and the rejected ones, and return the former."""
    out = job_dir(spark, "dashboard_sales_model")
    sales_model.write_sales_model(spark, tables_dir, out, as_of)
    return sales_model.read_sales_model(spark, out)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are often in the same order, for bundles and shelf placement."""
    shop = Shop(spark, tables_dir)
    return catalogue.products_bought_together(shop.lines, shop.product)


def time_to_next_purchase(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """How long buyers take to come back, with those still away counted as waiting."""
    return cohorts.time_to_next_purchase(Shop(spark, tables_dir).orders, as_of)


def mergeable_sales_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a small summary of each day and region, and estimate the last
    twelve months before every month's end from these summaries alone."""
    daily = sketches.daily_sales_sketches(sales.with_region(Shop(spark, tables_dir).clean_orders))
    return sketches.trailing_sales(_write_and_read(spark, daily, "mergeable_sales_sketches", "daily_sales"))


def similar_partner_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ by at most two characters, to spot misspellings and partners entered twice."""
    return similar_names.similar_partner_names(Shop(spark, tables_dir).info)


def product_recommendations(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Five products for every known buyer that they have not bought yet."""
    shop = Shop(spark, tables_dir)
    return recommendations.product_recommendations(shop.order_lines, shop.orders, shop.product, as_of)


def merge_duplicate_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one record per person or company, and the orders under their ids."""
    shop = Shop(spark, tables_dir, materialized=True)
    groups = materialize_table(partner_groups.resolve_duplicate_partners(shop.info))
    _write_and_read(spark, partner_groups.orders_of_masters(shop.orders, groups), "merge_duplicate_partners", "shop_order")
    merged = partner_groups.merge_duplicate_partners(shop.info, shop.orders, groups)
    return _write_and_read(spark, merged, "merge_duplicate_partners", "partner_info")


def standardise_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write partner details and orders with official province names, and list every spelling found."""
    shop = Shop(spark, tables_dir, materialized=True)
    spellings = materialize_table(provinces.province_spellings(shop.info, shop.orders))
    for name, df, column in (("partner_info", shop.info, "province_city"), ("shop_order", shop.orders, "shipping_province_city")):
        _write_and_read(spark, provinces.with_official_names(df, column, spellings), "standardise_provinces", name)
    return spellings


def dashboard_sales_cube(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write the dashboard's figures for every combination of its dimensions, with all totals."""
    model = sales_model.sales_model_frame(Shop(spark, tables_dir), as_of).where("accepted")
    return _write_and_read(spark, sales_model.sales_cube(model), "dashboard_sales_cube", "figures")


def refresh_clean_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clean partner details and orders, write the seven reports from them, and return the customers."""
    written = pipeline.refresh_clean_reports(spark, tables_dir, job_dir(spark, "refresh_clean_reports"), as_of)
    return spark.read.parquet(written["customer_clean"])


def category_purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that buyers move to from one purchase to the next."""
    shop = Shop(spark, tables_dir)
    return purchase_paths.category_purchase_paths(shop.order_lines, shop.orders, shop.product)


def anonymised_customer_extract(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 10) -> DataFrame:
    """Write customer traits and spending bands that outsiders may see: at least ``k`` customers share each combination."""
    shop = Shop(spark, tables_dir)
    extract = anonymised.anonymised_customers(customers.customer_clean(shop.info, shop.partner, as_of), shop.orders, k)
    return _write_and_read(spark, extract, "anonymised_customer_extract", "customers")
