"""Fixed phrases by set-oriented relational mining (SETM).

The corpus is a relation of occurrences, sorted by piece and position.  A phrase
of ``k + 1`` words occurs where phrases of ``k`` words occur at two adjacent
positions of a piece, so each length is a merge join of the one before with
itself.  A grouped count then finds the frequent phrases, and a semi-join with
them thins the relation before the next length.

Occurrences of frequent phrases can be as many as the words of the corpus, so
the relation is not stored.  Each length works it out again from the texts, and
the semi-join is a table of bits, of the same size whatever the corpus.  A rare
phrase that shares a bit with a frequent one is left out by the next count.
Most pairs of words are rare, so pairs are first counted in hash buckets, and
only those whose bucket is full enough are counted by themselves.

The counts tell phrases apart by their keys alone.  Each frequent phrase also
keeps the sign of one text that has it, and a last pass takes its words from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spikewatch.llm.chunks import rows, runs
from spikewatch.llm.hashing import byte_table, mix, powers
from spikewatch.operators.traffic import attach, rank_within
from spikewatch.session import scratch_path

NO_LANGUAGE = "und"
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
WORDS = byte_table(BREAKS + b"\x20\x09")
CHUNK_BYTES = 1 << 22
#: Keys are dealt by their upper bits over this many slices of 2**16 buckets, whatever the corpus; fuller tables let more rare phrases through.
SLICES = 1 << 11
#: A text tells a phrase if this many bits are set, so that even with many phrases few others are told.
TELLING = 4
#: A row is one slice of a run of texts: its distinct keys, their counts, the sign of a text with each, and the buckets of pairs,
#: once for each occurrence.
COUNTS = pa.schema([("slice", pa.int32()), ("keys", pa.list_(pa.int64())), ("n", pa.list_(pa.int32())), ("signs", pa.list_(pa.int16())),
                    ("buckets", pa.binary())])
#: Rows with a key are frequent phrases.  Rows with a slice hold a bit for each bucket: whether the next length needs it, and
#: whether it has a text that tells a phrase.
FREQUENT = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("slice", pa.int32()), ("known", pa.binary()), ("telling", pa.binary())])
#: A phrase with the keys of its language, of its first words and of the rest at each cut.
PHRASES = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("lang_key", pa.int64()), ("phrase", pa.string()), ("head", pa.int64()),
                     ("tail", pa.int64()), ("starts", pa.list_(pa.int64())), ("rests", pa.list_(pa.int64()))])


class Run(NamedTuple):
    """The words of a run of texts: where they are, their keys, their positions, which are adjacent only within a piece, and the
    signs of their texts, which depend on nothing but the text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    position: np.ndarray
    signs: np.ndarray
    spoken: np.ndarray
    langs: list[str]

    def within(self, length: int) -> np.ndarray:
        """Whether so many words from each word on are in one piece."""
        return self.position[length - 1:] - self.position[:max(0, len(self.position) - length + 1)] == length - 1


def language_key(lang: str) -> np.uint64:
    """A number that keeps the phrases of one language apart from those of others."""
    data = np.frombuffer(lang.encode() + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
    return mix(np.array([(data * powers(len(data))).sum()], np.uint64))[0]


def joined(keys: np.ndarray) -> np.ndarray:
    """The keys of phrases of one more word, from those at adjacent positions."""
    return mix(keys[:-1]) + keys[1:]


def bucket_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - 16 - SLICES.bit_length() + 1)).astype(np.int64)


def telling_bucket(keys: np.ndarray, signs: np.ndarray, part: int) -> np.ndarray:
    """One of the ``TELLING`` buckets of a phrase in a text, all in the slice of the phrase."""
    return bucket_of(keys) >> 16 << 16 | (mix(keys + signs.astype(np.uint64)) >> np.uint64(16 * part) & np.uint64(0xFFFF)).astype(np.int64)


def marked(bits: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return (bits[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)


def split(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """The words of the texts; the same word has another key in another language."""
    for batch in batches:
        for i, j, data, at in runs(batch.column(1), CHUNK_BYTES):
            value = WORDS[data]
            inside = np.flatnonzero(value)
            if not len(inside):
                continue
            opens = np.zeros(len(data) + 1, bool)
            opens[at] = True
            first = np.flatnonzero(opens[inside] | (np.diff(inside, prepend=-2) > 1))
            starts, size = inside[first], np.diff(first, append=len(inside))
            place = np.arange(len(inside)) - np.repeat(first, size)
            keys = mix(np.add.reduceat(value[inside] * powers(int(size.max()))[place], first))
            owner = np.searchsorted(at, starts, "right") - 1
            breaks = np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)))
            langs = batch.column(0)[i:j].dictionary_encode()
            spoken, names = langs.indices.to_numpy()[owner], langs.dictionary.to_pylist()
            keys = mix(keys ^ np.array([language_key(x) for x in names], np.uint64)[spoken])
            opening = np.diff(owner, prepend=-1) > 0
            signs = (mix(np.add.reduceat(keys, np.flatnonzero(opening))) >> np.uint64(48)).astype(np.uint16)[np.cumsum(opening) - 1]
            yield Run(data, starts, size, keys, np.arange(len(starts)) + breaks[starts] + owner, signs, spoken, names)


def sliced(keys: np.ndarray, n: np.ndarray, signs: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """The rows of a run; keys and buckets are in order."""
    ends, cuts = (np.searchsorted(x, np.arange(SLICES + 1) << 16) for x in (bucket_of(keys), bucket))
    full, low = np.flatnonzero(np.diff(ends) + np.diff(cuts)), bucket.astype(np.uint16)
    at = pa.array(np.append(ends[full], len(keys)).astype(np.int32))
    lists = {name: pa.ListArray.from_arrays(at, pa.array(x)) for name, x in
             (("keys", keys.view(np.int64)), ("n", n.astype(np.int32)), ("signs", signs.view(np.int16)))}
    return rows(COUNTS, slice=full, buckets=[low[cuts[k]:cuts[k + 1]].tobytes() for k in full.tolist()], **lists)


def _words(least: int):
    """Counts of the words and languages, and the buckets of pairs.  A run that fills a bucket alone need not give more than ``least`` of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in split(batches):
            keys, n = np.unique(x.keys, return_counts=True)
            keys = np.append(keys, np.array([language_key(lang) for lang in x.langs], np.uint64))
            n, order = np.append(n, np.bincount(x.spoken, minlength=len(x.langs))), np.argsort(keys, kind="stable")
            bucket = np.sort(bucket_of(joined(x.keys)[x.within(2)]))
            bucket = bucket[np.arange(len(bucket)) - np.searchsorted(bucket, bucket) < least]
            yield sliced(keys[order], n[order], np.zeros(len(keys), np.uint16), bucket)
    return run


def _phrases(length: int, known: Broadcast):
    """Counts of the phrases of ``length`` words that may be frequent: pairs in full buckets, and longer ones of two frequent phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in split(batches):
            keys = x.keys
            for _ in range(2, max(length, 3)):
                keys = joined(keys)
            if length == 2:
                kept = marked(known.value, bucket_of(keys))
            else:
                frequent = marked(known.value, bucket_of(keys))
                keys, kept = joined(keys), frequent[:-1] & frequent[1:]
            at = np.flatnonzero(kept & x.within(length))
            if len(at):
                keys, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                yield sliced(keys, n, x.signs[at[first]], np.zeros(0, np.int64))
    return run


def bitmap(bucket: np.ndarray, least: int = 1) -> bytes:
    """A bit for each bucket of a slice: whether it is given ``least`` times or more."""
    return np.packbits(np.bincount(bucket & 0xFFFF, minlength=1 << 16) >= least, bitorder="little").tobytes()


def _frequent(least: int, length: int):
    """The frequent phrases of a slice."""
    def run(part: pa.Table) -> pa.Table:
        keys, n, signs = (pc.list_flatten(part.column(c)).to_numpy() for c in ("keys", "n", "signs"))
        keys, first, place = np.unique(keys.view(np.uint64), return_index=True, return_inverse=True)
        n = np.bincount(place, n, len(keys)).astype(np.int64)
        kept = n >= least
        keys, n, signs = keys[kept], n[kept], signs[first[kept]].view(np.uint16)
        if length == 1:
            known = bitmap(np.frombuffer(b"".join(part.column("buckets").to_pylist()), np.uint16).astype(np.int64), least)
        else:
            known = bitmap(bucket_of(keys))
        telling = np.concatenate([telling_bucket(keys, signs, k) for k in range(TELLING)])
        bits = rows(FREQUENT, slice=part.column("slice")[:1].to_numpy(), known=[known], telling=[bitmap(telling)])
        return pa.Table.from_batches([rows(FREQUENT, key=keys.view(np.int64), n=n), bits], FREQUENT)
    return run


def _tell(longest: int, telling: Broadcast):
    """The frequent phrases of the texts that tell them, and a few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in split(batches):
            levels, langs = [x.keys], np.array([language_key(lang) for lang in x.langs], np.uint64).view(np.int64)
            for length in range(2, longest + 1):
                levels.append(joined(levels[-1]))
                keys = levels[-1]
                at = np.flatnonzero(x.within(length))
                for part in range(TELLING):
                    at = at[marked(telling.value, telling_bucket(keys[at], x.signs[at], part))]
                keys, first = np.unique(keys[at], return_index=True)
                at = at[first]
                starts = np.stack([levels[k - 1][at] for k in range(1, length)], 1).view(np.int64)
                rests = np.stack([levels[length - k - 1][at + k] for k in range(1, length)], 1).view(np.int64)
                words = [[x.data[x.starts[k]:x.starts[k] + x.sizes[k]].tobytes() for k in range(i, i + length)] for i in at.tolist()]
                yield rows(PHRASES, key=keys.view(np.int64), lang=[x.langs[k] for k in x.spoken[at].tolist()], lang_key=langs[x.spoken[at]],
                           phrase=[b" ".join(w).decode() for w in words], head=starts[:, -1], tail=rests[:, 0],
                           starts=list(starts), rests=list(rests))
    return run


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The phrases of two words or more that occur ``least`` times or more in a language, and the counts of all keys they hold.

    Phrases have the columns ``key, lang, lang_key, phrase, head, tail, starts,
    rests, n``.  ``head`` and ``tail`` are the keys of the phrase without its last
    and first word, ``starts[k]`` and ``rests[k]`` those of its first ``k + 1``
    words and of the others.  Counts have ``key, n``; a language's count is its words.
    The texts are read once for each length and once more.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    paths, telling, known = [], np.zeros((SLICES, 1 << 13), np.uint8), None

    def stored(table: DataFrame, name: str) -> str:
        path = scratch_path(spark, name)
        table.write.option("compression", "zstd").parquet(path)
        return path

    for length in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(known.ravel()) if length > 1 else None
        counted = texts.mapInArrow(_phrases(length, shared) if shared else _words(least), from_arrow_schema(COUNTS))
        paths.append(stored(counted.groupBy("slice").applyInArrow(_frequent(least, length), from_arrow_schema(FREQUENT)), f"frequent-{length}"))
        if shared:
            shared.destroy()
        known = np.zeros_like(telling)
        for r in spark.read.parquet(paths[-1]).where("slice is not null").collect():  # two bits a bucket, whatever the corpus
            known[r.slice] = np.frombuffer(r.known, np.uint8)
            if length > 1:
                telling[r.slice] |= np.frombuffer(r.telling, np.uint8)
        if not known.any():
            break
    shared = spark.sparkContext.broadcast(telling.ravel())
    told = spark.read.parquet(stored(texts.mapInArrow(_tell(longest, shared), from_arrow_schema(PHRASES)), "occurrences-2"))
    shared.destroy()
    counts = spark.read.parquet(*paths).where("key is not null").select("key", "n")
    return told.dropDuplicates(["key"]).join(counts, "key"), counts


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as a-z.  A phrase has 2 to ``longest``
    words of one piece and occurs ``least`` times or more.  With ``a`` its count,
    ``l`` and ``r`` the counts of the two parts that a cut leaves and ``n`` the
    language's words, its score is the lowest ``1000 * a * n / (l * r)`` of all
    cuts, rounded down; of equal cuts the first counts.  A phrase that always
    occurs within a longer one is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score`` by descending score, then
    descending ``a``, then phrase.  A null language is ``und``.  Null and empty
    texts have no words, repeated rows count each time, and other columns are
    ignored.  Words are told apart by 64-bit hashes.
    """
    phrases, counts = frequent_phrases(docs, least, longest, text_col, lang_col)
    totals = phrases.select("lang", F.col("lang_key").alias("key")).distinct().join(counts, "key").select("lang", F.col("n").alias("words"))
    inside = phrases.select(F.explode(F.array("head", "tail")).alias("key"), F.col("n").alias("whole"))
    inside = inside.groupBy("key").agg(F.max("whole").alias("whole"))
    kept = phrases.join(inside, "key", "left").where("whole is null or whole < n")
    cuts = kept.select("key", "lang", "phrase", F.col("n").alias("a"), F.posexplode(F.arrays_zip("starts", "rests")).alias("k", "cut"))
    cuts = cuts.select("key", "lang", "phrase", "a", "k", F.col("cut.starts").alias("start"), F.col("cut.rests").alias("rest"))
    cuts = cuts.join(counts.toDF("start", "l"), "start").join(counts.toDF("rest", "r"), "rest")
    wide = "decimal(38,0)"
    scored = attach(cuts, totals, ["lang"], "all_", fields=("words",)).withColumn("score", F.expr(
        f"cast(1000 * cast(a as decimal(20,0)) * cast(all_words as decimal(17,0)) as {wide})"
        f" div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = scored.groupBy("key", "lang", "phrase", "a", "all_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
    ranked = rank_within(best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, salt_key="phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The fixed phrases of each language in the documents of a folder of tables."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
