"""A folder of tables replaced as a whole, one committed run at a time.

Each run writes every table into a fresh folder ``<root>/<table>/run=<id>``
and then records a commit marker ``<root>/_commits/run_id=<id>``.  Readers use
the newest committed run, so a run stopped part-way is invisible: the previous
tables stay current until a later run commits, and no table ever holds rows
from two runs.  Nothing is deleted; earlier runs remain readable by id.

Markers and tables are written with Spark's own file commit protocol, so the
store works on any file system Spark can write to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from starmart.session import new_run_id

_COMMITS = "_commits"


class TableStore:
    """Whole-run replacement of a set of tables under ``root``, in Parquet unless told otherwise."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = fmt
        self.options = dict(options or {})

    def table_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def begin(self) -> str:
        """Start a run; returns its id.  Nothing is visible until ``commit``."""
        return new_run_id()

    def write(
        self,
        run_id: str,
        name: str,
        df: DataFrame,
        *,
        sort_by: Sequence[str] = (),
        hash_by: Sequence[str] = (),
    ) -> None:
        """Write one table of a run.

        ``sort_by`` range-partitions and sorts the rows, so files follow the
        key and readers can skip row groups by it.  ``hash_by`` instead groups
        rows by the partition key and sorts within each file, as a keyed store
        does.
        """
        out = df
        if hash_by:
            out = out.repartition(*hash_by).sortWithinPartitions(*(list(hash_by) + list(sort_by)))
        elif sort_by:
            out = out.orderBy(*sort_by)
        out.write.format(self.format).options(**self.options).mode("errorifexists").save(self.table_path(name, run_id))

    def commit(self, run_id: str, tables: Sequence[str]) -> None:
        """Make a run's tables current."""
        marker = self.spark.createDataFrame([(run_id, list(tables))], "run string, tables array<string>")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/{_COMMITS}/run_id={run_id}")

    def current_run(self) -> str | None:
        """The newest committed run id, or None when nothing was committed."""
        try:
            commits = self.spark.read.schema("run string, tables array<string>").json(f"{self.root}/{_COMMITS}")
        except AnalysisException:
            return None
        latest = commits.agg(F.max("run").alias("run")).first()
        return None if latest is None else latest["run"]

    def read(self, name: str, run_id: str | None = None, schema: StructType | None = None) -> DataFrame:
        """A table as of a run (default: the newest committed one).

        Formats that keep no types, such as CSV, need the ``schema``."""
        run = run_id or self.current_run()
        if run is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self._load(name, run, schema)

    def _load(self, name: str, run_id: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self.options)
        return (reader if schema is None else reader.schema(schema)).load(self.table_path(name, run_id))

    def has_table(self, name: str, run_id: str | None = None) -> bool:
        run = run_id or self.current_run()
        if run is None:
            return False
        try:
            self._load(name, run).schema
        except AnalysisException:
            return False
        return True
