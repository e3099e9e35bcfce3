"""Document lengths in flat token files that have no index.

A token file is one run of fixed-width ids in which a separator id ends every
document.  The files are read in blocks.  Each block is searched for separators
with vector operations, and documents that cross blocks are put together by a
prefix scan over the blocks' remainders, so a document may span any number of
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spikewatch.session import scratch_path


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 22) -> DataFrame:
    """``(file, block, ids)`` for the flat token files under a path.

    Spark reads a binary file whole, so files must stay below 2 GB.
    ``block_bytes`` must be a multiple of the id width.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length", "content")
    count = F.greatest(F.ceil(F.col("length") / block_bytes), F.lit(1)).cast("int")
    return (files.select("file", "content", F.explode(F.sequence(F.lit(0), count - 1)).alias("block"))
            .select("file", F.col("block").cast("long").alias("block"),
                    F.substring("content", F.col("block") * block_bytes + 1, F.lit(block_bytes)).alias("ids")))


def _search(separator: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer() or b"", kind) for x in batch.column(2)]
            ends = [np.flatnonzero(x == separator) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "n", "ends"])
    return run


def document_lengths(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """``(file, document, n_tokens, closed)`` for every document in ``blocks(file, block, ids)``.

    ``document`` counts from 0 in each file, and ``n_tokens`` leaves the
    separator out.  Ids after a file's last separator are one more document with
    ``closed`` false.  Two separators in a row enclose an empty document.
    """
    path = scratch_path(blocks.sparkSession, "separators")
    (blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), "ids")
     .mapInArrow(_search(separator, f"<u{id_bytes}"), "file string, block long, n long, ends array<long>").write.parquet(path))
    found = blocks.sparkSession.read.parquet(path)
    closes = F.size("ends") > 0
    rest = F.when(closes, F.col("n") - 1 - F.element_at("ends", -1)).otherwise(F.col("n"))
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    scan = (found.withColumn("rest", rest)
            .withColumn("first", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
            .withColumn("last", F.lead("block").over(order).isNull()))
    # Blocks since the last separator share ``first``, but for the block that holds that separator.
    run = F.when(closes, F.col("first") + F.size("ends")).otherwise(F.col("first"))
    held = scan.groupBy("file", run.alias("first")).agg(F.sum("rest").alias("held"), F.max("last").alias("last"))
    ends = F.col("ends")
    inner = (scan.select("file", "first", F.posexplode("ends").alias("k", "end"), ends)
             .where("k > 0").select("file", (F.col("first") + F.col("k")).alias("document"),
                                    (F.col("end") - F.get("ends", F.col("k") - 1) - 1).alias("n_tokens"), F.lit(True).alias("closed")))
    opening = (scan.where(closes).select("file", "first", F.get("ends", F.lit(0)).alias("head"))
               .join(held.select("file", "first", "held"), ["file", "first"], "left")
               .select("file", F.col("first").alias("document"), (F.col("head") + F.coalesce("held", F.lit(0))).alias("n_tokens"),
                       F.lit(True).alias("closed")))
    tail = held.where("last and held > 0").select("file", F.col("first").alias("document"), F.col("held").alias("n_tokens"),
                                                  F.lit(False).alias("closed"))
    return inner.unionByName(opening).unionByName(tail)
