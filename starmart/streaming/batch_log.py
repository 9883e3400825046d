"""An append-only log of micro-batch outputs, written exactly once per batch.

Structured Streaming replays a micro-batch with the same id after a failure or
restart.  Each batch is written to ``data/batch_id=<id>/attempt=<tag>`` and
then marked committed under ``_commits``; a replayed batch whose commit marker
exists is skipped, so no batch is counted twice, and readers take only
committed attempts, so a batch stopped half-way is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

_COMMIT_SCHEMA = "batch_id bigint, attempt string"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        """Whether the batch has a marker; no other batch's marker is read."""
        try:
            marker = self.spark.read.schema("attempt string").json(f"{self.root}/_commits/batch_id={batch_id}")
        except AnalysisException:
            return False
        return marker.limit(1).count() > 0

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows unless that batch is already committed."""
        if self.is_committed(batch_id):
            return
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{self.root}/data/batch_id={batch_id}/attempt={attempt}")
        # One row made by Spark itself, so that no Python worker has to start for it.
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
        marker.write.mode("errorifexists").json(
            f"{self.root}/_commits/batch_id={batch_id}/attempt={attempt}"
        )

    def rows(self) -> DataFrame | None:
        """Every committed row with its batch_id; None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        data = self.spark.read.option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn(
            "attempt", F.col("attempt").cast("string")
        )
        return data.join(chosen, ["batch_id", "attempt"]).drop("attempt")

    def summed_per_key(self, keys: Sequence[str], values: Sequence[str]) -> DataFrame | None:
        """For each key, the sums of the values over all committed batches, in the values' own types."""
        rows = self.rows()
        if rows is None:
            return None
        types = {f.name: f.dataType for f in rows.schema.fields}
        return rows.groupBy(*keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in values])
