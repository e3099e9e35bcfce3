"""Blocklist sinks: a keyed table, a text file of addresses, and an external store.

All writers only add rows.  The keyed sink adds the keys it does not hold yet
(a left anti join against the stored keys), so writing the same result twice
changes nothing.  The text sink appends one line per distinct address and
never rewrites earlier files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.session import shared_dir

KEYED_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType(), False),
    T.StructField("listed_at", T.TimestampType(), True),
    T.StructField("origin", T.StringType(), True),
])

# Characters trimmed from both ends of a text blocklist line.
LINE_SPACE = " \t\r\n"


def trim_space(c: Column) -> Column:
    """``c`` without surrounding spaces, tabs, carriage returns and newlines."""
    return F.btrim(c, F.lit(LINE_SPACE))


def normalise_ip(c: Column) -> Column:
    """Address text trimmed and lower-cased (IPv6 letters are not case-sensitive)."""
    return F.lower(trim_space(c))


class KeyedBlocklist:
    """A blocklist table keyed on ``ip`` (``ip, listed_at, origin``), stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, entries: DataFrame) -> KeyedBlocklist:
        """Write ``entries`` (in :data:`KEYED_SCHEMA`) as the initial table."""
        entries.select("ip", "listed_at", "origin").write.mode("errorifexists").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(KEYED_SCHEMA).parquet(self.path)

    def new_keys(self, ips: DataFrame) -> DataFrame:
        """Distinct ``ip`` values of ``ips`` that equal no stored key (exact text)."""
        stored = self.read().select("ip")
        return ips.select("ip").where(F.col("ip").isNotNull()).distinct().join(stored, "ip", "left_anti")

    def upsert(self, ips: DataFrame, origin: str | None) -> int:
        """Add every new ``ip`` with ``origin`` and the write time; stored entries stay as they are.

        The new keys are materialised before the append, so the table read
        for the anti join is never the one being written.  Returns the number
        of keys added.
        """
        shared_dir(self.spark)
        origin_col = F.lit(origin).cast("string")
        added = self.new_keys(ips).select(
            "ip", F.current_timestamp().alias("listed_at"), origin_col.alias("origin")).checkpoint()
        n = added.count()
        if n:
            added.write.mode("append").parquet(self.path)
        return n


class TextBlocklist:
    """A text blocklist: a folder of UTF-8 text files, one address per line."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, lines: DataFrame) -> TextBlocklist:
        """Write ``lines`` (column ``value``) as the initial files, byte for byte."""
        lines.select("value").write.mode("errorifexists").option("lineSep", "\n").text(self.path)
        return self

    def read(self) -> DataFrame:
        """Every line, split on newline only (a trailing carriage return stays in its line)."""
        return self.spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true") \
            .text(self.path).select("value")

    def append(self, ips: DataFrame, batch_id: int | None = None) -> None:
        """Append one line per distinct ``ip``.

        With ``batch_id`` the lines go to their own ``batch=<id>`` folder that a
        repeat of the same batch replaces, so a replayed micro-batch leaves the
        file set unchanged.
        """
        out = ips.select(F.col("ip").alias("value")).where(F.col("value").isNotNull()).distinct()
        if batch_id is None:
            out.write.mode("append").option("lineSep", "\n").text(self.path)
        else:
            out.write.mode("overwrite").option("lineSep", "\n").text(f"{self.path}/batch={batch_id}")

    def read_batches(self) -> DataFrame:
        """The lines of :meth:`append_batches` with their ``batch``."""
        return self.spark.read.schema("value STRING, batch BIGINT").option("lineSep", "\n").text(self.path)

    def append_batches(self, ips: DataFrame, key: str = "batch_id") -> None:
        """Append one line per distinct ``ip`` of every batch, each batch in a folder that a repeat replaces."""
        lines = ips.where(F.col("ip").isNotNull()).select(F.col(key).alias("batch"), F.col("ip").alias("value")).distinct()
        (lines.hint("rebalance", "batch").write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n").text(self.path))


def put_items(ips: DataFrame, client_factory: Callable[[], object], table: str) -> None:
    """Put one ``{'ip': ...}`` item per distinct ip into an external key-value table.

    ``client_factory`` builds a client on the executor (one per partition);
    the client needs ``put_item(TableName=..., Item=...)``.  Items are keyed on
    ``ip``, so a repeated put is harmless.
    """

    def write(rows: Iterable) -> None:
        client = client_factory()
        for row in rows:
            client.put_item(TableName=table, Item={"ip": row["ip"]})

    ips.select("ip").where(F.col("ip").isNotNull()).distinct().foreachPartition(write)
