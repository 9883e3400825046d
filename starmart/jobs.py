"""Runnable jobs: each takes a session and the folder that holds the tables.

The folder holds ``sales_feed.parquet`` (the raw feed) and the stored star
(``dim_*.parquet``, ``fact_sales.parquet``).  Jobs that write (the load, the
publishing jobs) put their output under a new folder inside the session's
shared checkpoint folder unless a target is given.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.plans import (
    analytics, baskets, checks, concentration, customer_history, duplicate_members, forecast, marts, order_values, prices,
    profiling, reports, segments, similar_names, stock,
)
from starmart.plans import dimensions as dims
from starmart.plans import fact as fact_mod
from starmart.plans.publish import load_time_now, prepare_for_serving
from starmart.plans.star import build_dimensions, load_star, stage_typed_feed
from starmart.plans.typed import typed_feed as type_feed
from starmart.schemas import STAR_TABLES
from starmart.session import scratch_path
from starmart.sinks.named import NamedStore, publish_named
from starmart.sinks.serving import publish_keyed, publish_sorted
from starmart.sinks.versioned import TableStore
from starmart.sources.tables import read_feed, read_star, read_table


# --- the feed -----------------------------------------------------------------------------


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row typed and cleaned, with the four match keys."""
    return type_feed(read_feed(spark, folder))


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return type_feed(read_feed(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_customer(spark, _typed(spark, folder))


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_seller(spark, _typed(spark, folder))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_product(spark, _typed(spark, folder))


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_store(spark, _typed(spark, folder))


def build_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_supplier(spark, _typed(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dims.build_dim_date(spark, _typed(spark, folder))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact over the feed, keyed against dimensions built from the same feed."""
    typed = stage_typed_feed(spark, read_feed(spark, folder))
    return _build_fact(spark, typed)


def _build_fact(spark: SparkSession, typed: DataFrame) -> DataFrame:
    return fact_mod.build_fact_sales(typed, build_dimensions(spark, typed))


def feed_to_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The load job: feed to a checked star, stored as one committed run.

    Returns the row count of each stored table, read back."""
    store = TableStore(spark, target or scratch_path(spark, "star"))
    return load_star(spark, read_feed(spark, folder), store)


def feed_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows that cannot make a complete sale, with reasons; passing and
    quarantined rows are written to separate outputs."""
    root = target or scratch_path(spark, "quarantine")
    return profiling.write_quarantine(read_feed(spark, folder), f"{root}/passing", f"{root}/quarantined")


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quality_profile(read_feed(spark, folder))


def bad_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.bad_sale_dates(read_feed(spark, folder))


def feed_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows(read_feed(spark, folder))


def conflicting_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_latest_rows(_typed(spark, folder))


def merged_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.merged_member_conflicts(_typed(spark, folder))


def resolve_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and suppliers that the load split into several members, grouped."""
    return duplicate_members.resolve_duplicate_members(_typed(spark, folder))


def similar_member_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store and supplier names that differ by a typing error or by case only."""
    return similar_names.similar_member_names(_typed(spark, folder))


def customer_history_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every version of each customer with its days, and count sales by the version of their day."""
    store = TableStore(spark, target or scratch_path(spark, "customer-history"))
    run = store.begin()
    store.write(run, "customer_versions", customer_history.customer_versions(_typed(spark, folder)))
    store.commit(run, ["customer_versions"])
    tables = [read_table(spark, folder, name) for name in ("dim_customer", "dim_date", "fact_sales")]
    return customer_history.sales_by_customer_then(store.read("customer_versions", run), *tables)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price that a product had, for how long, and what was sold meanwhile."""
    return prices.product_price_history(_typed(spark, folder))


def dim_customer_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer dimension against one freshly built from the feed."""
    fresh = dims.build_dim_customer(spark, _typed(spark, folder))
    return analytics.dim_customer_diff(read_table(spark, folder, "dim_customer"), fresh)


# --- marts over the stored star -----------------------------------------------------------


def _mart(spark: SparkSession, folder: str, name: str, top: int | None = None) -> DataFrame:
    return marts.build_mart(name, read_star(spark, folder), top)


def mart_sales_by_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_products")


def mart_sales_by_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_customers")


def mart_sales_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_time")


def mart_sales_by_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_stores")


def mart_sales_by_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_suppliers")


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_product_quality")


def sales_by_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "mart_sales_by_sellers")


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return marts.rating_sales_correlation(star["dim_product"], star["fact_sales"])


def ordered_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.ordered_quality(_mart(spark, folder, "mart_product_quality"))


def publish_fill_defaults(
    spark: SparkSession, folder: str, load_time: _dt.datetime | None = None
) -> DataFrame:
    """The customer mart as served: defaults filled and the run's load time added."""
    return prepare_for_serving(_mart(spark, folder, "mart_sales_by_customers"), load_time or load_time_now())


def mart_limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a spot-check preview shows of each mart: any 10 (12 for months)."""
    star = read_star(spark, folder)
    frames = []
    for name in marts.MART_NAMES:
        n = 12 if name == "mart_sales_by_time" else 10
        preview = marts.build_mart(name, star, marts.UNRANKED).limit(n)
        frames.append(preview.agg(F.count(F.lit(1)).cast("bigint").alias("preview_rows")).select(
            F.lit(name).alias("mart"), "preview_rows"
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- reports ------------------------------------------------------------------------------


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_mart(spark, folder, "mart_sales_by_products", top=10), k=10)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_mart(spark, folder, "mart_sales_by_customers", top=10), k=10)


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(_mart(spark, folder, "mart_sales_by_stores", top=5), k=5)


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_suppliers(_mart(spark, folder, "mart_sales_by_suppliers", top=5), k=5)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_mart(spark, folder, "mart_sales_by_products", marts.UNRANKED))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_country(_mart(spark, folder, "mart_sales_by_customers", marts.UNRANKED))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(mart_sales_by_time(spark, folder))


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_trend(mart_sales_by_time(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_comparison(mart_sales_by_time(spark, folder))


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_geography(_mart(spark, folder, "mart_sales_by_stores", marts.UNRANKED))


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_supplier_country(_mart(spark, folder, "mart_sales_by_suppliers", marts.UNRANKED))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_extremes(read_table(spark, folder, "dim_product"))


def most_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_reviewed(mart_product_quality(spark, folder))


def top_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_rated_products(mart_product_quality(spark, folder))


# --- analyses of the stored star ----------------------------------------------------------


def mart_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.mart_totals_reconcile(read_star(spark, folder))


def unknown_member_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unknown_member_share(read_table(spark, folder, "fact_sales"))


def weekday_weekend_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_weekend_sales(read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales"))


def quarterly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quarterly_trend(read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales"))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return analytics.category_monthly_revenue(star["dim_product"], star["dim_date"], star["fact_sales"])


def store_supplier_mix(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return analytics.store_supplier_mix(star["dim_store"], star["dim_supplier"], star["fact_sales"])


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_cohorts(read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """How recently, how often and for how much each customer bought, as scores from 1 to 5."""
    return segments.customer_segments(read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy on the same day, and how much more often than by chance."""
    return baskets.products_bought_together(read_table(spark, folder, "fact_sales"))


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category: the last year with its forecast, and the coming year."""
    star = read_star(spark, folder)
    return forecast.category_revenue_forecast(star["dim_product"], star["dim_date"], star["fact_sales"])


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of the sale amount per store and month."""
    return order_values.order_value_percentiles(read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The few products that bring most of the revenue, and the many that bring little."""
    return concentration.product_abc_classes(_mart(spark, folder, "mart_sales_by_products", marts.UNRANKED))


def stock_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Products that run out soon, and those still in stock when they expire."""
    star = read_star(spark, folder)
    return stock.stock_outlook(star["dim_product"], star["dim_date"], star["fact_sales"])


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """How far each calendar month lies above or below its year's average month."""
    return concentration.monthly_seasonality(mart_sales_by_time(spark, folder))


def product_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return analytics.product_monthly_rank(star["dim_product"], star["dim_date"], star["fact_sales"])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(read_table(spark, folder, "fact_sales"))


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_buyers_by_month(
        read_table(spark, folder, "dim_date"), read_table(spark, folder, "fact_sales")
    )


# --- checks -------------------------------------------------------------------------------


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = {"sales_feed": read_feed(spark, folder), **read_star(spark, folder)}
    return checks.row_counts(tables)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_key_violations(read_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.foreign_key_violations(read_star(spark, folder))


# --- serving ------------------------------------------------------------------------------


def _all_marts(star: dict[str, DataFrame], names: Sequence[str] = marts.MART_NAMES) -> dict[str, DataFrame]:
    return {name: marts.build_mart(name, star) for name in names}


def star_to_sorted_store(
    spark: SparkSession, folder: str, target: str | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """Compute the six marts from the stored star and publish them sorted by key."""
    store = TableStore(spark, target or scratch_path(spark, "sorted-store"))
    _, counts = publish_sorted(store, _all_marts(read_star(spark, folder)), load_time or load_time_now())
    return counts


def star_to_keyed_store(
    spark: SparkSession, folder: str, target: str | None = None, load_time: _dt.datetime | None = None
) -> DataFrame:
    """Compute the six marts from the stored star and publish one row per key."""
    store = TableStore(spark, target or scratch_path(spark, "keyed-store"))
    _, counts = publish_keyed(store, _all_marts(read_star(spark, folder)), load_time or load_time_now())
    return counts


def marts_to_named_store(
    spark: SparkSession,
    folder: str,
    fmt: str = "orc",
    options: Mapping[str, str] | None = None,
    targets: Mapping[str, Mapping[str, str]] | None = None,
    load_time: _dt.datetime | None = None,
) -> DataFrame:
    """Publish the six marts to the store that ``fmt`` and ``options`` name, and read them back cell by cell.

    ``targets`` says where each mart goes (see ``starmart.sinks.named``).  The
    load time and the correlation, which is one figure for all rows, are not returned."""
    if targets is None:
        root = scratch_path(spark, "named-store")
        targets = {name: {"path": f"{root}/{name}"} for name in marts.MART_NAMES}
    store = NamedStore(spark, fmt, options or {}, targets)
    published = publish_named(store, _all_marts(read_star(spark, folder)), load_time or load_time_now())
    return reduce(DataFrame.unionByName, [_cells(name, mart) for name, mart in published.items()])


def _cells(name: str, mart: DataFrame) -> DataFrame:
    """One row per row and column of a published mart, with the value as text."""
    entity = [c for c in marts.MART_KEYS[name] if not c.endswith("_rank")]
    shown = [c for c in mart.columns if c not in ("loaded_at", "rating_sales_corr")]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in shown]
    return mart.select(F.lit(name).alias("mart"), F.concat_ws("-", *entity).alias("row_key"), F.inline(F.array(*cells)))


def expected_mart_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Rows each published mart must hold, from the star it is computed from."""
    dim_rows = {t: star[t].agg(F.count(F.lit(1)).alias("n")) for t in ("dim_product", "dim_customer", "dim_store", "dim_supplier")}
    months = marts.dated_days(star["dim_date"]).select("year_num", "month_num").distinct().agg(
        F.count(F.lit(1)).alias("n")
    )
    source = {
        "mart_sales_by_products": dim_rows["dim_product"],
        "mart_sales_by_customers": dim_rows["dim_customer"],
        "mart_sales_by_time": months,
        "mart_sales_by_stores": dim_rows["dim_store"],
        "mart_sales_by_suppliers": dim_rows["dim_supplier"],
        "mart_product_quality": dim_rows["dim_product"],
    }
    frames = [df.select(F.lit(name).alias("mart"), F.col("n").cast("bigint").alias("expected_rows")) for name, df in source.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_published_marts(
    spark: SparkSession, folder: str, sorted_target: str | None = None, keyed_target: str | None = None
) -> DataFrame:
    """Publish the six marts to both stores, read each back and compare its row
    count with the count the star implies."""
    star = read_star(spark, folder)
    load_time = load_time_now()
    sorted_store = TableStore(spark, sorted_target or scratch_path(spark, "sorted-store"))
    keyed_store = TableStore(spark, keyed_target or scratch_path(spark, "keyed-store"))
    sorted_run, _ = publish_sorted(sorted_store, _all_marts(star), load_time)
    published = {name: sorted_store.read(name, sorted_run) for name in marts.MART_NAMES}
    keyed_run, _ = publish_keyed(keyed_store, published, load_time)
    return published_mart_status(
        {"sorted": (sorted_store, sorted_run), "keyed": (keyed_store, keyed_run)}, expected_mart_rows(star)
    )


def published_mart_status(stores: dict[str, tuple[TableStore, str]], expected: DataFrame) -> DataFrame:
    """One row per (sink, mart): rows read back (0 when missing) and whether
    they are present and as many as expected."""
    frames = []
    for sink, (store, run) in stores.items():
        for name in marts.MART_NAMES:
            if store.has_table(name, run):
                counted = store.read(name, run).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            else:
                counted = store.spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))
            frames.append(counted.select(F.lit(sink).alias("sink"), F.lit(name).alias("mart"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    joined = out.join(expected, "mart", "left")
    return joined.select(
        "sink",
        "mart",
        "row_count",
        ((F.col("row_count") > 0) & (F.col("row_count") == F.col("expected_rows"))).alias("ok"),
    )


def mart_refresh_all(
    spark: SparkSession,
    folder: str,
    mart_names: Sequence[str] | None = None,
    target: str | None = None,
    load_time: _dt.datetime | None = None,
) -> DataFrame:
    """End to end: feed to a checked star, the requested marts to both stores,
    and the reports from the published marts.

    ``mart_names`` takes the short names (products, customers, time, stores,
    suppliers, quality); an unknown name fails before anything is written.
    Returns one row per mart with its published row count and revenue total.
    """
    requested = list(mart_names) if mart_names is not None else list(marts.MART_SHORT_NAMES)
    unknown = [n for n in requested if n not in marts.MART_SHORT_NAMES]
    if unknown:
        raise ValueError(f"unknown mart name(s) {unknown}; known: {', '.join(marts.MART_SHORT_NAMES)}")
    names = [marts.MART_SHORT_NAMES[n] for n in requested]
    root = target or scratch_path(spark, "refresh")
    star_store = TableStore(spark, f"{root}/star")
    load_star(spark, read_feed(spark, folder), star_store)
    run = star_store.current_run()
    star = {t: star_store.read(t, run) for t in STAR_TABLES}
    stamp = load_time or load_time_now()
    sorted_store = TableStore(spark, f"{root}/sorted")
    keyed_store = TableStore(spark, f"{root}/keyed")
    sorted_run, _ = publish_sorted(sorted_store, _all_marts(star, names), stamp)
    published = {name: sorted_store.read(name, sorted_run) for name in names}
    publish_keyed(keyed_store, published, stamp)
    write_reports(spark, published, TableStore(spark, f"{root}/reports"))
    frames = []
    for name in names:
        revenue = marts.MART_REVENUE.get(name)
        total = F.sum(revenue).cast("decimal(18,2)") if revenue else F.lit(None).cast("decimal(18,2)")
        frames.append(published[name].agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"), total.alias("total_revenue")
        ).select(F.lit(name).alias("mart"), "row_count", "total_revenue"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_reports(spark: SparkSession, published: dict[str, DataFrame], store: TableStore) -> list[str]:
    """Run every report whose mart was published and store the results as one run."""
    served = {name: df.drop("loaded_at") for name, df in published.items()}
    wanted = {
        "top_products": ("mart_sales_by_products", reports.top_products),
        "revenue_by_category": ("mart_sales_by_products", reports.revenue_by_category),
        "top_customers": ("mart_sales_by_customers", reports.top_customers),
        "customers_by_country": ("mart_sales_by_customers", reports.customers_by_country),
        "monthly_trend": ("mart_sales_by_time", reports.monthly_trend),
        "yearly_trend": ("mart_sales_by_time", reports.yearly_trend),
        "period_comparison": ("mart_sales_by_time", reports.period_comparison),
        "top_stores": ("mart_sales_by_stores", reports.top_stores),
        "sales_by_geography": ("mart_sales_by_stores", reports.sales_by_geography),
        "top_suppliers": ("mart_sales_by_suppliers", reports.top_suppliers),
        "sales_by_supplier_country": ("mart_sales_by_suppliers", reports.sales_by_supplier_country),
        "most_reviewed": ("mart_product_quality", reports.most_reviewed),
        "top_rated_products": ("mart_product_quality", reports.top_rated_products),
    }
    run = store.begin()
    written = []
    for report, (mart, build) in wanted.items():
        if mart in served:
            store.write(run, report, build(served[mart]))
            written.append(report)
    store.commit(run, written)
    return written
