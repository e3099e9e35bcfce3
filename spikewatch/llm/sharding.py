"""Balanced sharding: shards of equal row counts that keep equal texts together.

Documents with the same text form a group, which takes the label of one shard.
Larger groups choose first, each the fullest shard that still holds it whole.
A group that fits into no shard is cut over the fewest shards that hold it.
Unlinked documents then fill the places left, so shard sizes differ by one row
at most.  Fewer groups are cut than there are shards, however many groups there are.

Groups of one size are alike, so the choice is made on the number of groups of
each size, not on groups or documents.  All numbering uses bucketed running
totals, so a group may hold any share of the rows.  Only column functions and
joins are used.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, functions as F

from spikewatch.llm.numbering import with_running_total
from spikewatch.session import scratch_path

ROWS_PER_BUCKET = 5_000


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def choose_shards(sizes: list[tuple[int, int]], free: list[int]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Places for groups, given ``(rows, number of groups)`` of each size; takes them from ``free``, the places by shard.

    Returns ``(rows, last, places)``: the groups of that size up to number
    ``last`` (not included) that no earlier entry covers have their rows up to
    ``end`` in ``shard``, for each ``(end, shard)`` of ``places``.
    """
    chosen = []
    for rows, groups in sorted(sizes, reverse=True):
        done = 0
        for shard in sorted(range(len(free)), key=lambda k: (free[k], k)):
            if fit := min(groups - done, free[shard] // rows):
                done += fit
                free[shard] -= fit * rows
                chosen.append((rows, done, [(rows, shard)]))
        while done < groups:  # each cut fills a shard
            places, end = [], 0
            while end < rows:
                holds = [k for k, n in enumerate(free) if n >= rows - end]
                shard = min(holds, key=lambda k: free[k]) if holds else max(range(len(free)), key=lambda k: free[k])
                part = min(free[shard], rows - end)
                end += part
                free[shard] -= part
                places.append((end, shard))
            done += 1
            chosen.append((rows, done, places))
    return chosen


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows into shards 0 to ``shards - 1`` whose row counts are at most one apart.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in each shard).  Null texts are linked
    with nothing and have the checksum of an empty text.  Rows that repeat an id
    each get a place of their own.
    """
    text = F.col(text_col).cast("string")
    filled = F.coalesce(text, F.lit(""))
    link = F.when(text.isNotNull(), F.concat_ws("-", F.hex(F.xxhash64(text)), F.hex(F.crc32(text)), F.octet_length(text)))
    base = _stored(docs.select(F.col(id_col).alias("doc"), (F.octet_length(filled) + 16).cast("long").alias("size"),
                               F.crc32(filled).alias("text_crc32"), link.alias("link"),
                               F.monotonically_increasing_id().alias("row")), "shard-input")
    count = base.count()
    spread = 1 + count // ROWS_PER_BUCKET
    free = [count // shards + (k < count % shards) for k in range(shards)]

    # The rows of a group are numbered, and its places say which numbers go to which shard.
    groups = _stored(base.where("link is not null").groupBy("link").agg(F.count("*").alias("rows")).where("rows > 1"), "groups")
    sizes = [(r["rows"], r["count"]) for r in groups.groupBy("rows").count().collect()]  # n rows have under sqrt(2n) sizes
    chosen = base.sparkSession.createDataFrame(
        choose_shards(sizes, free), "rows long, last long, places array<struct<end:long,shard:int>>")
    chosen = chosen.groupBy("rows").agg(F.sort_array(F.collect_list(F.struct("last", "places"))).alias("chosen"))
    own = F.get(F.filter("chosen", lambda c: c["last"] > F.col("before")), F.lit(0))
    places = (with_running_total(groups, ["rows"], "link", spread).join(F.broadcast(chosen), "rows")
              .select("link", own["places"].alias("places")))
    rest = [F.struct(F.lit(end).cast("long").alias("end"), F.lit(k).alias("shard")) for k, end in enumerate(accumulate(free))]
    rows = base.join(places, "link", "left").withColumn("link", F.when(F.col("places").isNotNull(), F.col("link")))
    rows = with_running_total(rows.withColumn("link", F.coalesce("link", F.lit(""))), ["link"], "row", spread)
    fits = F.filter(F.coalesce("places", F.array(*rest)), lambda p: p["end"] > F.col("before"))
    rows = rows.select("doc", "size", "text_crc32", "row", F.get(fits, F.lit(0))["shard"].alias("shard"))
    return (with_running_total(rows, ["shard"], "row", spread, name="slot")
            .select(F.col("doc").alias(id_col), "size", "text_crc32", "shard", "slot"))


def document_shards(spark, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts, equal texts together."""
    rows = balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
