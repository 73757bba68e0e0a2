"""Job entry points: each takes a SparkSession and the folder of the delivered tables.

Every job reads the raw tables from `source_dir` (`<source_dir>/<table>.parquet`), builds what it
needs (silver, then the star) and returns a lazy DataFrame; nothing is collected to the driver.
The analyses use the data set's reference date `AS_OF` and load stamp `LOADED_AT`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar import AS_OF
from velostar.plans import (
    baskets,
    buyer_counts,
    deliveries,
    demand,
    estimates,
    explore,
    gold,
    identities,
    key_register,
    load_checks,
    loads,
    prices,
    profile,
    quality,
    reports,
    retention,
    trends,
    updates,
)
from velostar.plans.gold import Star, build_star
from velostar.plans.silver import (
    Silver,
    build_silver,
    clean_categories,
    clean_customers,
    clean_demographics,
    clean_locations,
    clean_products,
    clean_sales,
)
from velostar.sources.extracts import parse_lines, quarantine
from velostar.sources.tables import read_bronze, read_extract_lines, read_table

FORECAST_FROM = date(2025, 1, 1)
"""The first day after the last orders of the snapshot."""


def silver_from(spark: SparkSession, source_dir: str) -> Silver:
    return build_silver(read_bronze(spark, source_dir))


def star_from(spark: SparkSession, source_dir: str) -> Star:
    """The star built from the raw tables of `source_dir` (the dimensions' numbering is persisted)."""
    return build_star(silver_from(spark, source_dir))


def customers_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the customer dimension without keys, which only the fact needs."""
    return gold.customer_rows(*[f(spark, source_dir) for f in (silver_customers, silver_demographics, silver_locations)])


def products_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the product dimension without keys."""
    return gold.product_rows(silver_products(spark, source_dir), silver_categories(spark, source_dir))


# Silver tables.
def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customers(read_table(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_products(read_table(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_demographics(read_table(spark, source_dir, "erp_cust_az12"))


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_locations(read_table(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_categories(read_table(spark, source_dir, "erp_px_cat_g1v2"))


# Star schema.
def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_from(spark, source_dir)
    return gold.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101).df


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_from(spark, source_dir)
    return gold.dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2).df


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_from(spark, source_dir).fact_sales


def fact_unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_unmatched_keys(star_from(spark, source_dir))


# Exploration.
def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_countries(customers_from(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(products_from(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customer_age_range(customers_from(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_range(silver_sales(spark, source_dir))


def sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.sales_totals(star_from(spark, source_dir))


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.entity_counts(star_from(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.kpi_summary(star_from(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(customers_from(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(customers_from(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(products_from(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(products_from(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_category(star_from(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_customer(star_from(spark, source_dir))


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.quantity_by_country(star_from(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_products(star_from(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.bottom_products(star_from(spark, source_dir))


# Trends and segments.
def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_sales_trend(star_from(spark, source_dir))


def running_sales_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.running_sales_ytd(star_from(spark, source_dir))


def product_yearly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.product_yearly_performance(star_from(spark, source_dir))


def category_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.category_sales_share(star_from(spark, source_dir))


def product_cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.product_cost_segments(products_from(spark, source_dir))


def customer_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customer_segment_counts(star_from(spark, source_dir))


# Prices over time.
def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.product_version_history(read_table(spark, source_dir, "crm_prd_info"))


def monthly_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    versions, categories = read_table(spark, source_dir, "crm_prd_info"), silver_categories(spark, source_dir)
    return prices.monthly_category_margin(silver_sales(spark, source_dir), versions, categories)


# Baskets and demand.
def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(silver_sales(spark, source_dir))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts for the year after the data set's last full one, with that one as backtest."""
    return demand.product_demand_forecast(silver_sales(spark, source_dir), silver_products(spark, source_dir), year=AS_OF.year - 1)


def slow_moving_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand.slow_moving_products(silver_sales(spark, source_dir), silver_products(spark, source_dir))


# Reports.
def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers(star_from(spark, source_dir))


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products(star_from(spark, source_dir))


def report_customers_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_customers_summary(reports.report_customers(star_from(spark, source_dir)))


def report_products_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_products_summary(reports.report_products(star_from(spark, source_dir)))


# Data-quality checks on bronze.
def dq_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_key_violations(read_bronze(spark, source_dir))


def dq_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_untrimmed(read_bronze(spark, source_dir))


def dq_value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_value_domain(read_bronze(spark, source_dir))


def dq_null_or_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_null_or_negative(read_bronze(spark, source_dir))


def dq_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_date_order(read_bronze(spark, source_dir))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_sales_date_order(read_bronze(spark, source_dir))


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_sales_consistency(read_bronze(spark, source_dir))


def dq_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_future_dates(read_bronze(spark, source_dir))


def dq_rule_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_rule_preview(read_bronze(spark, source_dir))


def dq_check_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_check_summary(read_bronze(spark, source_dir))


# Profiles of the input tables.
def _inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in profile.PROFILED_TABLES}


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_profile(_inputs(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_profile(_inputs(spark, source_dir))


# Estimates.
def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_monthly_customers(star_from(spark, source_dir))


def customer_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.customer_spend_quantiles(star_from(spark, source_dir))


# Warehouse loads into a new warehouse folder in the session's shared checkpoint folder.
def silver_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six silver tables from the given bronze tables; rows per silver table."""
    run = loads.new_run(spark)
    run.store.create_layers(["silver"])
    loads.load_silver(run, read_bronze(spark, source_dir))
    return run.counts("silver").select("table_name", "row_count")


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, then publish the star and both reports; rows per gold table."""
    run = loads.new_run(spark)
    run.store.create_layers(["silver", "gold"])
    loads.load_silver(run, read_bronze(spark, source_dir))
    loads.publish_gold(run)
    return run.counts("gold").select("table_name", "row_count")


# Deliveries after the snapshot.
def extract_batch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    run = loads.new_run(spark)
    return deliveries.ingest_deliveries(run, read_extract_lines(spark, source_dir))


def extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine(parse_lines(read_extract_lines(spark, source_dir)))


def customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver customers from the snapshot, then merge every delivered revision into it."""
    run = loads.new_run(spark)
    run.load("silver", "crm_cust_info", lambda: clean_customers(read_table(spark, source_dir, "crm_cust_info")))
    return deliveries.merge_customer_deliveries(run, read_extract_lines(spark, source_dir))


def product_version_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge delivered product versions into the history and store the re-closed silver products."""
    run = loads.new_run(spark)
    history = read_table(spark, source_dir, "crm_prd_info").withColumn("line_id", F.lit(None).cast("long"))
    return deliveries.merge_product_deliveries(run, history, read_extract_lines(spark, source_dir))


def sales_batch_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store silver sales from the snapshot, then add each first delivery's cleansed lines once."""
    run = loads.new_run(spark)
    run.load("silver", "crm_sales_details", lambda: clean_sales(read_table(spark, source_dir, "crm_sales_details")))
    run.flush()
    return deliveries.merge_sales_deliveries(run, read_extract_lines(spark, source_dir))


def warehouse_delivery_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the snapshot, bring all deliveries through every layer; the published sales lines."""
    run = loads.new_run(spark)
    run.store.create_layers(loads.LAYERS)
    for name, rows in read_bronze(spark, source_dir).as_dict().items():
        run.load("bronze", name, lambda r=rows: r)
    updates.update_warehouse(run, read_extract_lines(spark, source_dir))
    return updates.published_sales(run.store)


def surrogate_key_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the keys of the snapshot's customers and products, then those that deliveries bring."""
    store = loads.new_run(spark).store
    key_register.register_snapshot(store, *[read_table(spark, source_dir, t) for t in ("crm_cust_info", "crm_prd_info")])
    key_register.register_deliveries(store, read_extract_lines(spark, source_dir))
    return key_register.registered_keys(store)


def customer_count_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the buyers of the snapshot, add those of the deliveries; customers per month, quarter and year."""
    store = loads.new_run(spark).store
    of_snapshot = {"received_at": F.lit(None).cast("timestamp_ntz"), "batch_id": F.lit(None).cast("long")}
    buyer_counts.add_buyers(store, silver_sales(spark, source_dir).withColumns(of_snapshot))
    delivered = deliveries.delivered_rows(read_extract_lines(spark, source_dir), deliveries.SALES_FILE, first_only=True)
    buyer_counts.add_buyers(store, clean_sales(delivered, keep=("received_at", "batch_id")))
    return buyer_counts.buyers_by_period(store)


# Who the customers are, and whether they come back.
def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    demographics = clean_demographics(read_table(spark, source_dir, "erp_cust_az12"))
    return identities.customer_identity_groups(read_table(spark, source_dir, "crm_cust_info"), demographics)


def customer_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The half-year after the last orders of the snapshot, and the one before it as a test."""
    return retention.customer_order_forecast(silver_sales(spark, source_dir), silver_customers(spark, source_dir), FORECAST_FROM)


# Checks of what a load has made.
def warehouse_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    dimensions = customers_from(spark, source_dir), products_from(spark, source_dir)
    return load_checks.warehouse_quality_checks(silver_from(spark, source_dir), *dimensions)


def duplicated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    dimensions = customers_from(spark, source_dir), products_from(spark, source_dir)
    return load_checks.duplicated_sales(silver_sales(spark, source_dir), *dimensions)


# Further analyses of the same data: cohorts, regional months, shipping and delivery lateness.
def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customer_cohorts(star_from(spark, source_dir))


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.delivery_lateness(read_extract_lines(spark, source_dir))


def revenue_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.revenue_by_country_month(star_from(spark, source_dir))


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.shipping_performance(star_from(spark, source_dir))
