"""Merging a new feed batch into a stored star without rebuilding it.

Beside each dimension the star keeps a small version table: for members with a
source id, the (sale date, line id) of the row that won; for merged store and
supplier members, the match key and, per attribute, the line id of the value
that won.  A batch is merged by one aggregation per dimension over the current
members (as candidate rows carrying those stamps) and the batch's rows, with
the same winner rule as a full build, so the result equals a build over all
batches together while no earlier feed row is read again.

Members already present keep their surrogate keys; new members are numbered
after the largest key, in source id (or match key) order.  The batch's facts
are keyed against the merged dimensions and appended with sale keys after the
largest one.  Merging into an empty star is a full build.

Storage: dimensions, version tables and the list of merged batches are one
``TableStore`` run per merge (they are small next to the fact); the fact is a
folder per merged batch, listed by that run.  A merge commits the batch's fact
folder and the new dimensions together, and a batch already listed is skipped,
so rerunning a batch adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.functions.dates import calendar_columns, date_key
from starmart.operators.members import with_unknown_member
from starmart.operators.numbering import number_rows
from starmart.plans.dimensions import (
    LATEST_DIMENSIONS,
    MERGED_DIMENSIONS,
    NEWEST_LAST,
    LatestDimension,
    MergedDimension,
)
from starmart.plans.fact import FACT_ORDER, keyed_sales
from starmart.schemas import DIM_DATE_DDL, DIMENSION_TABLES, FACT_SALES_DDL, STAR_DDL, UNKNOWN, columns_of, schema_of
from starmart.sinks.versioned import TableStore

_WIN = "__win"
_BATCHES = "merged_batches"
_BATCHES_DDL = "batch string, attempt string"


def _versions_table(table: str) -> str:
    return f"{table}_versions"


def _line(attr: str) -> str:
    return f"{attr}__line"


def _next_key(dim: DataFrame, key: str) -> F.Column:
    """One-row scalar: the largest key present, plus one (1 for an empty dimension)."""
    return dim.select(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()


# --- members with a source id ---------------------------------------------------------------


def merge_latest(
    dim: DataFrame, versions: DataFrame, batch: DataFrame, spec: LatestDimension
) -> tuple[DataFrame, DataFrame]:
    """(merged dimension, merged versions) for a dimension of latest rows."""
    src = spec.source_id
    names = [n for n, _ in spec.attributes]
    current = dim.where(F.col(spec.key) != 0).join(versions, src).select(
        src,
        F.col(spec.key).alias("__key"),
        F.struct(
            F.col("stamp_date").alias("__o0"),
            F.col("stamp_line").alias("__o1"),
            *[F.col(n) for n in names],
        ).alias(_WIN),
    )
    incoming = batch.where(F.col(src).isNotNull()).select(
        src,
        F.lit(None).cast("bigint").alias("__key"),
        F.struct(
            *[F.col(c).alias(f"__o{i}") for i, c in enumerate(NEWEST_LAST)],
            *[F.col(c).alias(n) for n, c in spec.attributes],
        ).alias(_WIN),
    )
    winners = current.unionByName(incoming).groupBy(src).agg(
        F.max(_WIN).alias(_WIN), F.max("__key").alias("__key")
    )
    members = winners.select(src, "__key", *[F.col(f"{_WIN}.{n}").alias(n) for n in names],
                             F.col(f"{_WIN}.__o0").alias("stamp_date"), F.col(f"{_WIN}.__o1").alias("stamp_line"))
    # Materialised once: the dimension and its version table are both read from it.
    members = _assign_keys(members.checkpoint(), spec.key, [F.col(src).asc()], _next_key(dim, spec.key))
    real = members.select(*columns_of(spec.ddl))
    return (
        with_unknown_member(dim.sparkSession, real, spec.unknown),
        members.select(src, "stamp_date", "stamp_line"),
    )


def _assign_keys(members: DataFrame, key: str, order: Sequence[F.Column], start: F.Column) -> DataFrame:
    """Keep ``__key`` where present; number the rest from ``start`` in ``order``."""
    kept = members.where(F.col("__key").isNotNull()).withColumn(key, F.col("__key"))
    new = number_rows(members.where(F.col("__key").isNull()), order, key, start=start)
    return kept.unionByName(new).drop("__key")


# --- merged members (stores, suppliers) ---------------------------------------------------------


def merge_merged(
    dim: DataFrame, versions: DataFrame, batch: DataFrame, spec: MergedDimension
) -> tuple[DataFrame, DataFrame]:
    """(merged dimension with match keys, merged versions) for a merged dimension.

    ``dim`` holds the stored columns; the match keys come from ``versions``."""
    k1, k2 = spec.match_keys
    names = [n for n, _ in spec.attributes]
    current = dim.where(F.col(spec.key) != 0).join(versions, spec.key).select(
        k1,
        k2,
        F.col(spec.key).alias("__key"),
        *[
            F.when(F.col(n).isNotNull(), F.struct(F.col(_line(n)).alias("i"), F.col(n).alias("v"))).alias(n)
            for n in names
        ],
    )
    known = batch.where(~((F.col(k1) == UNKNOWN) & (F.col(k2) == UNKNOWN)))
    incoming = known.select(
        k1,
        k2,
        F.lit(None).cast("bigint").alias("__key"),
        *[
            F.when(F.col(c).isNotNull(), F.struct(F.col("id").alias("i"), F.col(c).alias("v"))).alias(n)
            for n, c in spec.attributes
        ],
    )
    winners = current.unionByName(incoming).groupBy(k1, k2).agg(
        F.max("__key").alias("__key"), *[F.min(n).alias(n) for n in names]
    )
    members = winners.select(
        k1, k2, "__key",
        *[F.col(f"{n}.v").alias(n) for n in names],
        *[F.col(f"{n}.i").alias(_line(n)) for n in names],
    ).checkpoint()
    members = _assign_keys(members, spec.key, [F.col(k1).asc(), F.col(k2).asc()], _next_key(dim, spec.key))
    unknown = {**spec.unknown, k1: UNKNOWN, k2: UNKNOWN}
    real = members.select(*columns_of(spec.ddl), k1, k2)
    return (
        with_unknown_member(dim.sparkSession, real, unknown),
        members.select(spec.key, k1, k2, *[_line(n) for n in names]),
    )


# --- dates and facts ------------------------------------------------------------------------


def merge_dates(dim_date: DataFrame, batch: DataFrame) -> DataFrame:
    """The date dimension plus every batch date it lacks."""
    days = batch.select(F.col("sale_date").alias("full_date")).where("full_date IS NOT NULL").distinct()
    new = days.join(dim_date.select("full_date"), "full_date", "left_anti")
    rows = new.select(date_key("full_date").alias("date_key"), "full_date", *calendar_columns("full_date"))
    return dim_date.unionByName(rows.select(*columns_of(DIM_DATE_DDL)))


def batch_facts(batch: DataFrame, dims: dict[str, DataFrame], start: F.Column) -> DataFrame:
    """The batch's fact rows keyed against ``dims``, sale keys from ``start``."""
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    numbered = number_rows(keyed_sales(batch, dims), order, "sale_key", start=start, unique_order=False)
    return numbered.select(*columns_of(FACT_SALES_DDL))


# --- the stored incremental star ----------------------------------------------------------


class IncrementalStar:
    """A star under ``root`` that grows batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/dimensions")

    def _empty(self, ddl: str) -> DataFrame:
        return self.spark.createDataFrame([], schema_of(ddl))

    def _fact_path(self, batch: str, attempt: str) -> str:
        return f"{self.root}/fact_sales/batch={batch}/attempt={attempt}"

    def _state(self) -> tuple[str | None, dict[str, DataFrame]]:
        run = self.store.current_run()
        if run is None:
            return None, {}
        names = [*DIMENSION_TABLES, _BATCHES]
        names += [_versions_table(s.table) for s in (*LATEST_DIMENSIONS, *MERGED_DIMENSIONS)]
        return run, {n: self.store.read(n, run) for n in names}

    def merged_batches(self) -> list[str]:
        _, state = self._state()
        return [] if not state else [r["batch"] for r in state[_BATCHES].select("batch").collect()]

    def dimension(self, table: str) -> DataFrame:
        """A dimension as of the last merge, without helper columns."""
        run, state = self._state()
        if run is None:
            raise FileNotFoundError(f"nothing merged under {self.root}")
        return state[table].select(*columns_of(STAR_DDL[table]))

    def fact(self) -> DataFrame:
        """The fact rows of every merged batch."""
        _, state = self._state()
        if not state:
            return self._empty(FACT_SALES_DDL)
        paths = [self._fact_path(r["batch"], r["attempt"]) for r in state[_BATCHES].collect()]
        return self.spark.read.parquet(*paths) if paths else self._empty(FACT_SALES_DDL)

    def merge(self, batch_name: str, batch: DataFrame) -> bool:
        """Merge one typed feed batch; False (and no change) when ``batch_name``
        was merged before."""
        run, state = self._state()
        if run is not None and batch_name in self.merged_batches():
            return False
        dims: dict[str, DataFrame] = {}
        versions: dict[str, DataFrame] = {}
        for spec in LATEST_DIMENSIONS:
            dim = state.get(spec.table, self._empty(spec.ddl))
            ver = state.get(_versions_table(spec.table), self._empty(
                f"{spec.source_id} bigint, stamp_date date, stamp_line bigint"))
            dims[spec.table], versions[spec.table] = merge_latest(dim, ver, batch, spec)
        for spec in MERGED_DIMENSIONS:
            k1, k2 = spec.match_keys
            dim = state.get(spec.table, self._empty(spec.ddl))
            lines = ", ".join(f"{_line(n)} bigint" for n, _ in spec.attributes)
            ver = state.get(_versions_table(spec.table), self._empty(
                f"{spec.key} bigint, {k1} string, {k2} string, {lines}"))
            dims[spec.table], versions[spec.table] = merge_merged(dim, ver, batch, spec)
        dim_date = state.get("dim_date")
        if dim_date is None:
            dim_date = with_unknown_member(self.spark, self._empty(DIM_DATE_DDL), {"date_key": 0})
        dims["dim_date"] = merge_dates(dim_date, batch)

        # The new run's dimensions are written first (invisible until the
        # commit) and the batch's facts are keyed against the written copies,
        # so no dimension is computed over the batch twice.  Store and
        # supplier lookups take their match keys from the version tables.
        new_run = self.store.begin()
        for spec in (*LATEST_DIMENSIONS, *MERGED_DIMENSIONS):
            stored = dims[spec.table]
            if spec in MERGED_DIMENSIONS:
                stored = stored.select(*columns_of(spec.ddl))
            self.store.write(new_run, spec.table, stored)
            self.store.write(new_run, _versions_table(spec.table), versions[spec.table])
        self.store.write(new_run, "dim_date", dims["dim_date"])
        lookups = {spec.table: self.store.read(spec.table, new_run) for spec in LATEST_DIMENSIONS}
        lookups.update({spec.table: self.store.read(_versions_table(spec.table), new_run) for spec in MERGED_DIMENSIONS})

        attempt = f"a{uuid.uuid4().hex}"
        first_sale = self.fact().select(F.coalesce(F.max("sale_key"), F.lit(0)) + 1).scalar()
        batch_facts(batch, lookups, first_sale).write.mode("errorifexists").parquet(
            self._fact_path(batch_name, attempt))

        listed = state.get(_BATCHES, self._empty(_BATCHES_DDL))
        batches = listed.unionByName(self.spark.createDataFrame([(batch_name, attempt)], _BATCHES_DDL))
        self.store.write(new_run, _BATCHES, batches.coalesce(1))
        tables = [*DIMENSION_TABLES, _BATCHES] + [_versions_table(s.table) for s in (*LATEST_DIMENSIONS, *MERGED_DIMENSIONS)]
        self.store.commit(new_run, tables)
        return True
