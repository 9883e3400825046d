"""Monthly revenue per category for the coming year.

Months are put into years that end with the latest month of sales, so a year is
forecast from complete years before it.  Four plain models compete, and a year is
forecast by the one that had the smallest total error over all years before it.
Means suit steady sales.  Where single orders make or break a month, the median is
closer to most months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.functions.money import MONEY, sum_or_zero
from starmart.plans.marts import dated_days
from starmart.session import checkpoint_root

# Years before the forecast one that averages are taken over.
YEARS = 3
# The models, preferred in this order if their errors are equal or no year can tell.
MODELS = ("last_year", "same_month", "level_and_season", "median_month")


def _revenue_by_month(dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue per category and month (counted from year 0)."""
    days = dated_days(dim_date).select("date_key", (F.year("full_date") * 12 + F.month("full_date") - 1).alias("month"))
    sales = fact.join(dim_product.select("product_key", "category"), "product_key").join(days, "date_key")
    return sales.groupBy("category", "month").agg(sum_or_zero("sale_total_price").alias("revenue"))


def _every_month(revenue: DataFrame) -> DataFrame:
    """A row for each category and month from the first sale (or a year before the last) to a year after the last.

    ``year`` is 0 for the twelve months up to the last sale and 1 for the coming
    twelve, whose revenue is NULL; ``place`` is the month's place within its year."""
    first, last = (F.lit(month).cast("int") for month in revenue.agg(F.min("month"), F.max("month")).first())
    empty = revenue.select("category").distinct().select(
        "category", F.explode(F.sequence(F.least(first, last - 11), last + 12)).alias("month"), F.lit(None).cast(MONEY).alias("revenue")
    )
    filled = revenue.unionByName(empty).groupBy("category", "month").agg(F.max("revenue").alias("revenue"))
    since = F.col("month") - last + 11
    return filled.select(
        "category", "month", F.floor(since / 12).cast("int").alias("year"), F.pmod(since, F.lit(12)).alias("place"),
        F.when(F.col("month") <= last, F.coalesce("revenue", F.lit(0))).cast(MONEY).alias("revenue"),
    )


def _earlier(years: int, *group: str, figure: str = "avg(revenue)") -> Column:
    """A figure of a group's months in the given number of years before."""
    return F.expr(figure).over(Window.partitionBy(*group).orderBy("year").rangeBetween(-years, -1)).cast("double")


def _with_models(months: DataFrame) -> DataFrame:
    """``months`` with each model's forecast, made from earlier years only."""
    by_place = months.groupBy("year", "place").agg(F.avg("revenue").alias("revenue"))
    seasons = by_place.select("year", "place", _earlier(YEARS, "place").alias("of_month"))
    levels = seasons.groupBy("year").agg(F.avg("of_month").alias("of_all"))
    season = seasons.join(F.broadcast(levels), "year").select("year", "place", F.try_divide("of_month", "of_all").alias("season"))
    forecasts = {
        "last_year": _earlier(1, "category", "place"),
        "same_month": _earlier(YEARS, "category", "place"),
        "level_and_season": _earlier(YEARS, "category") * F.coalesce("season", F.lit(1.0)),
        "median_month": _earlier(YEARS, "category", figure="percentile(revenue, 0.5)"),
    }
    joined = months.join(F.broadcast(season), ["year", "place"])
    return joined.select(*months.columns, *[F.coalesce(forecasts[m], F.lit(0.0)).alias(m) for m in MODELS])


def _best_model(errors: list[dict[str, float]], year: int) -> str:
    """The model with the smallest error over the years before ``year`` that have a year before them."""
    known = sorted((e for e in errors if e["year"] < year), key=lambda e: e["year"])[1:]
    return min(MODELS, key=lambda m: sum(e[m] for e in known))


def category_revenue_forecast(dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Each category's revenue in the last twelve months and the coming twelve, with its forecast.

    The last twelve months are forecast from the time before them, which shows how
    good the forecast of the coming twelve can be.  Categories without earlier
    sales have a forecast of 0.
    """
    checkpoint_root(fact.sparkSession)
    revenue = _revenue_by_month(dim_product, dim_date, fact).checkpoint()
    modelled = _with_models(_every_month(revenue)).checkpoint()
    misses = [F.sum(F.abs(F.col(m) - F.col("revenue").cast("double"))).alias(m) for m in MODELS]
    errors = [r.asDict() for r in modelled.where("year <= 0").groupBy("year").agg(*misses).collect()]  # one row per year
    chosen = F.when(F.col("year") == 0, F.col(_best_model(errors, 0))).otherwise(F.col(_best_model(errors, 1)))
    return modelled.where("year >= 0").select(
        "category",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        chosen.alias("forecast_revenue"),
        F.col("revenue").alias("actual_revenue"),
    )
