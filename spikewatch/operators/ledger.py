"""Outputs of a job that takes in batches once each, such as the polls of a topic or the files of a log folder.

All batches that wait are worked on together, as one grouped job, and every
output keeps the rows of a batch in a partition of its own.  A batch counts as
finished once its key is on the ledger, which happens last.  A run that was
stopped before that repeats its batches and replaces their partitions, so
nothing is lost or doubled.  One run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import shared_dir


class Ledger:
    """The finished batches and the outputs of one job under ``path``, which must be storage that all nodes share.

    ``key`` names the column that tells batches apart, and ``kind`` its type.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "batch_id", kind: str = "BIGINT"):
        self.spark, self.path, self.key, self.kind = spark, path.rstrip("/"), key, kind

    def finished(self) -> DataFrame:
        """The keys of the finished batches."""
        return self.stored("finished", f"{self.key} {self.kind}")

    def stored(self, name: str, schema: str) -> DataFrame:
        """An output's rows, those of unfinished batches included; none before the first write."""
        try:
            return self.spark.read.schema(schema).parquet(self.output(name))
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], schema)
            raise

    def pending(self, batches: DataFrame) -> DataFrame:
        """The keys of ``batches`` that are not finished, fixed at the time of the call."""
        shared_dir(self.spark)
        return batches.select(self.key).distinct().join(self.finished(), self.key, "left_anti").checkpoint()

    def write(self, name: str, rows: DataFrame) -> None:
        """Store an output's rows, and replace what it already holds of the same batches.

        Rows are gathered by batch, and large batches are split over several tasks.
        """
        (rows.hint("rebalance", self.key).write.partitionBy(self.key).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.output(name)))

    def output(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """An output's rows of all finished batches."""
        return self.stored(name, schema).join(self.finished(), self.key, "left_semi")

    def commit(self, batches: DataFrame) -> None:
        """Enter batches as finished."""
        batches.select(self.key).coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
