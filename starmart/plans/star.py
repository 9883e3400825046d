"""The load job: raw feed to a checked, stored star schema.

The feed is typed once and staged as Parquet under the shared checkpoint
folder; the six dimension builders and the fact builder then read only the
columns each needs from that copy.  The tables are written into a new,
uncommitted run (dimensions first, the fact last), checked as stored, and
only then committed, so a star that breaks a key rule is never current and
every table is computed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dimensions as dims_mod
from starmart.plans.checks import assert_star_valid, row_counts
from starmart.plans.fact import build_fact_sales
from starmart.plans.typed import typed_feed
from starmart.schemas import DIMENSION_TABLES, STAR_DDL, STAR_TABLES, columns_of
from starmart.session import scratch_path
from starmart.sinks.versioned import TableStore


def stage_typed_feed(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Type and clean the feed once; later readers prune columns from the copy."""
    path = scratch_path(spark, "typed-feed")
    typed_feed(feed).write.parquet(f"{path}/typed")
    return spark.read.parquet(f"{path}/typed")


def build_dimensions(spark: SparkSession, typed: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions; store and supplier keep their match keys for lookups."""
    return {
        "dim_customer": dims_mod.build_dim_customer(spark, typed),
        "dim_seller": dims_mod.build_dim_seller(spark, typed),
        "dim_product": dims_mod.build_dim_product(spark, typed),
        "dim_store": dims_mod.build_dim_store(spark, typed, keep_match_keys=True),
        "dim_supplier": dims_mod.build_dim_supplier(spark, typed, keep_match_keys=True),
        "dim_date": dims_mod.build_dim_date(spark, typed),
    }


def public_star(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star tables with exactly their stored columns (no helper keys)."""
    return {name: star[name].select(*columns_of(STAR_DDL[name])) for name in STAR_TABLES}


def build_star(spark: SparkSession, typed: DataFrame) -> dict[str, DataFrame]:
    """All seven tables over one typed feed, in their stored form."""
    dims = build_dimensions(spark, typed)
    fact = build_fact_sales(typed, dims)
    return public_star({**dims, "fact_sales": fact})


def load_star(
    spark: SparkSession,
    feed: DataFrame,
    store: TableStore,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build, check and store the star from a raw feed; a full refresh.

    Returns one row per stored table with the row count read back from
    storage.  ``on_table_written`` is called with each table name once it is
    written (for progress reporting).
    """
    typed = stage_typed_feed(spark, feed)
    star = build_star(spark, typed)
    run = store.begin()
    for name in (*DIMENSION_TABLES, "fact_sales"):
        store.write(run, name, star[name])
        if on_table_written is not None:
            on_table_written(name)
    written = {name: store.read(name, run) for name in STAR_TABLES}
    assert_star_valid(written)
    store.commit(run, STAR_TABLES)
    return row_counts(written)


def read_stored_star(store: TableStore, run_id: str | None = None) -> dict[str, DataFrame]:
    run = run_id or store.current_run()
    return {name: store.read(name, run) for name in STAR_TABLES}
