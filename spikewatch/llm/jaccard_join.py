"""Near-copies by an exact set-similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join follows the pigeonhole principle on a partitioned universe:

* Sets are handled in size bands.  In a band the hash space is cut into a fixed
  number of segments, and a segment of a set is the subset of its shingles that
  falls there.  Two linked sets differ in at most ``H`` shingles, and each one
  can spoil only one segment, so among any ``H + 1`` segments one is equal.
* A document therefore indexes ``H + 1`` of its segments.  A corpus-wide
  frequency table prices them, and the cheapest (rarest) are taken in one order
  that holds for all documents, so passages that many documents share are not
  used as long as anything rarer is there.
* Where some set has too few filled segments (its shingles fell together), the
  band also indexes one-deletion neighbourhoods: a segment and every subset of
  it with one shingle less.  It takes two differences to spoil such a segment.
  The smallest number that serves every set of the band is used.

Documents that share an indexed subset meet at the smallest set of its group
(their hub), never as pairs.  A hub's documents are first held against each
other by short parity bitmaps, whose distance never exceeds that of the sets.
Those with a possible partner are compared exactly.  A search that spreads from
linked document to linked document returns a spanning
forest, not all pairs.  Large neighbourhoods are dealt in blocks, and every two
blocks meet, so no group has to fit one task.

Sets are kept as sorted 64-bit hashes, and equal sets count once in the join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from spikewatch.llm.components import connected_components
from spikewatch.llm.hashing import SPACE_WORDS, blocks, mix, shingles, words
from spikewatch.session import scratch_path

WIDTH = 4                 # a band holds set sizes from WIDTH**k up to WIDTH**(k+1)
TABLE_BITS = 22           # the frequency table has this many bits of counters, whatever the corpus
SLICES = 64
CELL_SHINGLES = 1_000_000  # shingles of one block of a hub's neighbourhood
PARITY_BITS = 2048
SURVEY = pa.schema([("doc", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("parity", pa.binary()),
                    ("needs", pa.list_(pa.struct([("band", pa.int32()), ("need", pa.int32())]))),
                    ("slice", pa.int32()), ("counts", pa.binary())])


def band(size: int) -> int:
    k = 0
    while size >= WIDTH ** (k + 1):
        k += 1
    return k


def segments_of(k: int, fineness: int) -> int:
    return max(32, WIDTH ** (k + 1) * 2 // 3) * fineness


def bands_of(size: int, percent: int) -> list[tuple[int, int]]:
    """``(band, H)``: where a set of this size can meet partners, and their greatest difference.

    A set joins its own band, and the one below if a smaller partner can be there.
    """
    most = lambda partner: (size + partner) * (100 - percent) // (100 + percent)
    k = band(size)
    out = [(k, most(size * 100 // percent))]
    if k and -(-size * percent // 100) < WIDTH ** k:
        out.append((k - 1, most(WIDTH ** k - 1)))
    return out


def set_id(found: np.ndarray) -> int:
    """One number for a set of shingles, the same for equal sets."""
    return int(mix(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def parity(found: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` parts of the hash space, whether it holds an odd number of the set's shingles."""
    at = (found & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=PARITY_BITS).astype(np.uint8) & 1).tobytes()


def segment_of(found: np.ndarray, count: int) -> np.ndarray:
    """The segment of each hash: equal ranges of the hash space, so sorted sets stay in order."""
    return ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def deletions_needed(found: np.ndarray, count: int, differences: int) -> int:
    """How many leading segments need their one-deletion neighbourhoods for this set.

    0 if its filled segments suffice; more than ``count`` if nothing does.
    """
    filled, sizes = np.unique(segment_of(found, count), return_counts=True)
    short = differences + 1 - len(filled)
    if short <= 0:
        return 0
    large = filled[sizes >= 2]
    return int(large[short - 1]) + 1 if len(large) >= short else count + 1


def _survey(size: int, percent: int, fineness: int):
    """Per task: each document's set id, size, bitmap and needs by band, and the frequency table in slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for i, j, data, at in blocks(batch.column(1)):
                rows = []
                for doc, found in zip(batch.column(0)[i:j].to_pylist(), shingles(*words(data, at, SPACE_WORDS), size)):
                    some = len(found) > 0
                    need = [(k, deletions_needed(found, segments_of(k, fineness), h))
                            for k, h in (bands_of(len(found), percent) if some else ())]
                    rows.append({"doc": doc, "n_shingles": len(found), "set_id": set_id(found) if some else None,
                                 "parity": parity(found) if some else None,
                                 "needs": [{"band": k, "need": n} for k, n in need if n] or None})
                    np.add.at(table, (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64), 1)
                yield pa.RecordBatch.from_pylist(rows, SURVEY)
        yield pa.RecordBatch.from_pylist([{"slice": k, "counts": zlib.compress(part.astype("<u4").tobytes(), 1)}
                                          for k, part in enumerate(np.split(table, SLICES))], SURVEY)
    return run


def _price(mean: float):
    """Add up the slices of the frequency table as they arrive, and price them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, chunk in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(zlib.decompress(chunk.as_buffer()), "<u4")
                total[k] = total.get(k, 0) + counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([prices(c, mean).tobytes() for c in total.values()],
                                                                                     pa.binary())], ["slice", "prices"])
    return run


def prices(counts: np.ndarray, mean: float) -> np.ndarray:
    """How much more often than by chance each part of the hash space occurs: fine steps first, then doublings."""
    above = (counts - mean) / np.sqrt(mean + 1)
    return np.where(above < 8, 64 + 8 * above, 128 + 8 * np.log2(np.maximum(above, 8) / 8)).clip(0, 255).astype(np.uint8)


def index_rows(found: np.ndarray, k: int, differences: int, count: int, deletions: int,
               price: np.ndarray) -> np.ndarray:
    """The signatures under which one set is indexed in one band."""
    where = segment_of(found, count)
    starts = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    sizes = np.diff(starts, append=len(found))
    filled = where[starts]
    mixed = mix(found + np.uint64(k + 1))
    sums = np.add.reduceat(mixed, starts)
    place = filled * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k)
    exact = mix(sums ^ place)
    near = int(np.searchsorted(filled, deletions))
    out = []
    if near:
        last = int(starts[near]) if near < len(starts) else len(found)
        whole = np.repeat(np.arange(near), sizes[:near])
        fewer = mix((sums[whole] - mixed[:last]) ^ place[whole])[sizes[whole] >= 2]
        out = [exact[:near], fewer]
        differences -= int(np.minimum(sizes[:near], 2).sum())
    budget = differences + 1
    if budget > 0:
        rest = exact[near:]
        if budget < len(rest):
            cost = np.minimum.reduceat(price[(found >> np.uint64(64 - TABLE_BITS)).astype(np.int64)], starts)[near:]
            order = (cost.astype(np.uint64) << np.uint64(56)) | (rest >> np.uint64(8))
            rest = rest[np.argpartition(order, budget - 1)[:budget]]
        out.append(rest)
    return np.concatenate(out) if out else exact[:0]


def _index(size: int, percent: int, fineness: int, deletions: dict[int, int], price):
    """``(signature, set_id, n_shingles)`` rows; a set that recurs within a task is indexed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = price.value, set()
        for batch in batches:
            for _, _, data, at in blocks(batch.column(0)):
                rows, ids, sizes = [], [], []
                for found in shingles(*words(data, at, SPACE_WORDS), size):
                    if not len(found) or (own := set_id(found)) in seen:
                        continue
                    if len(seen) < 1_000_000:
                        seen.add(own)
                    for k, h in bands_of(len(found), percent):
                        got = index_rows(found, k, h, segments_of(k, fineness), deletions.get(k, 0), table)
                        rows.append(got)
                        ids.append(own)
                        sizes.append(len(found))
                if rows:
                    n = [len(r) for r in rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(rows).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), n)),
                         pa.array(np.repeat(np.array(sizes, np.int32), n))], ["signature", "set_id", "size"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, at in blocks(batch.column(1)):
                found = [s.view(np.int64) for s in shingles(*words(data, at, SPACE_WORDS), size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])
    return run


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every two sets which similar sets connect: a spanning forest.

    Starting anywhere, all sets not yet reached are compared with one reached
    set at a time, through the lists of the sets that hold each shingle.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = owner[np.argsort(tokens, kind="stable")]
    ends = np.cumsum(np.bincount(tokens))
    begins = np.append(0, ends[:-1])
    at = np.append(0, np.cumsum(sizes))
    open_, links = np.ones(len(sets), bool), []
    for seed in range(len(sets)):
        stack = [seed] if open_[seed] else []
        open_[seed] = False
        while stack and open_.any():
            x = stack.pop()
            own = tokens[at[x]:at[x + 1]]
            lengths = ends[own] - begins[own]
            spot = np.repeat(begins[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
            common = np.bincount(holders[spot], minlength=len(sets))
            near = np.flatnonzero(open_ & (100 * common >= percent * (sizes + sizes[x] - common)))
            open_[near] = False
            stack.extend(near.tolist())
            links += [(int(ids[x]), int(ids[y])) for y in near]
    return links


def _sieve(percent: int):
    """The sets of a cell that may have a partner there, judged by bitmaps and sizes."""
    def run(part: pa.Table) -> pa.Table:
        bits = np.frombuffer(b"".join(part.column("parity").to_pylist()), np.uint64).reshape(part.num_rows, -1)
        sizes = part.column("size").to_numpy().astype(np.int64)
        able = np.zeros(len(bits), bool)
        for x in range(len(bits) - 1):
            apart = np.maximum(np.bitwise_count(bits[x + 1:] ^ bits[x]).sum(1, dtype=np.int64), abs(sizes[x + 1:] - sizes[x]))
            near = apart * (100 + percent) <= (sizes[x + 1:] + sizes[x]) * (100 - percent)
            able[x + 1:] |= near
            able[x] |= near.any()
        return part.select(["hub", "i", "j", "set_id"]).filter(pa.array(able))
    return run


def _compare(percent: int):
    def run(part: pa.Table) -> pa.Table:
        ids = part.column("set_id").to_numpy()
        sets = [np.asarray(s.values).view(np.uint64) for s in part.column("shingles")]
        found = linked(ids, sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return run


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that links of at least ``percent`` % shingle similarity connect.

    Returns ``id_col``, ``n_shingles`` (size of the document's shingle set) and
    ``component_id`` (the smallest id reachable by links, itself included), one
    row for each input row.  Words end at ASCII white space and A-Z count as
    a-z.  A text of fewer words than a shingle has its whole sequence as its
    only shingle.  A null or empty text has no shingles and is linked with
    nothing.  Other columns are ignored.  ``percent`` must be 25 to 99.
    """
    if not 25 <= percent <= 99:
        raise ValueError("percent must be from 25 to 99")
    spark = docs.sparkSession
    base = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))

    fineness = 1
    while True:  # finer segments in the rare case that a set fills too few of them
        path = scratch_path(spark, "shingle-survey")
        base.mapInArrow(_survey(shingle_words, percent, fineness),
                        "doc long, n_shingles long, set_id long, parity binary, "
                        "needs array<struct<band:int,need:int>>, slice int, counts binary").write.parquet(path)
        survey = spark.read.parquet(path)
        needs = {r.band: r.need for r in survey.select(F.inline("needs")).groupBy("band")
                 .agg(F.max("need").alias("need")).collect()}
        if all(n <= segments_of(k, fineness) for k, n in needs.items()):
            break
        fineness *= 8
    mean = (survey.agg(F.sum("n_shingles").alias("n")).first().n or 0) / (1 << TABLE_BITS)
    slices = (survey.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
              .mapInArrow(_price(mean), "slice int, prices binary").collect())  # SLICES rows of one byte a counter, whatever the corpus
    price = spark.sparkContext.broadcast(np.frombuffer(b"".join(r.prices for r in sorted(slices)), np.uint8))

    rows = base.select("text").mapInArrow(_index(shingle_words, percent, fineness, needs, price),
                                          "signature long, set_id long, size int")
    group = Window.partitionBy("signature").orderBy("set_id")
    meets = (rows.withColumn("hub", F.first("set_id").over(group)).where("hub <> set_id")
             .groupBy("hub", "set_id").agg(F.first("size").alias("size")))
    path = scratch_path(spark, "shingle-meetings")
    meets.write.parquet(path)
    meets = spark.read.parquet(path)
    price.destroy()
    sets = survey.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.first("parity").alias("parity"), F.first("n_shingles").alias("size"))

    hubs = meets.groupBy("hub").agg(F.sum("size").alias("held"))
    hubs = hubs.withColumn("blocks", F.ceil(F.col("held") / CELL_SHINGLES).cast("int"))
    members = meets.select("hub", "set_id").unionAll(hubs.select("hub", F.col("hub").alias("set_id")))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (members.join(hubs.select("hub", "blocks"), "hub").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    path = scratch_path(spark, "shingle-cells")
    (cells.join(sets.select("set_id", "parity", "size"), "set_id").groupBy("hub", "i", "j")
     .applyInArrow(_sieve(percent), "hub long, i int, j int, set_id long").write.parquet(path))
    cells = spark.read.parquet(path)
    texts = cells.select("set_id").distinct().join(sets, "set_id").select("set_id", "doc").join(base, "doc").select("set_id", "text")
    path = scratch_path(spark, "shingle-sets")
    texts.mapInArrow(_sets(shingle_words), "set_id long, shingles array<long>").write.parquet(path)
    links = (cells.join(spark.read.parquet(path), "set_id").groupBy("hub", "i", "j")
             .applyInArrow(_compare(percent), "a long, b long"))

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    sets = sets.select("set_id", "doc").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = sets.groupBy("root").agg(F.min("doc").alias("component"))
    named = sets.join(smallest, "root").select("set_id", "component")
    return (survey.where("slice is null").join(named, "set_id", "left")
            .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies, with all its columns.

    Documents without words or without an id are kept.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle_words, percent)
    spare = groups.groupBy(F.col(id_col).alias("__id")).agg(F.min((F.col(id_col) != F.col("component_id")).cast("int")).alias("spare"))
    spare = spare.where("spare = 1").select("__id")
    return docs.join(spare, docs[id_col].cast("long") == spare["__id"], "left_anti")


def near_copy_components(spark, folder: str) -> DataFrame:
    """Group all documents of a folder of tables into near-copies."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
