"""Language-model scores of texts by context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision and each context (the last
0, 1, ... ``depth`` bytes) the corpus gives a count of zeros and ones, and the
Krichevsky-Trofimov estimate of the next bit follows from the two.  Context-tree
weighting mixes the estimates of all depths: each context's share is how well it
explains the corpus, against the contexts one byte longer that it splits into.

The counts come from the distinct byte sequences of ``depth + 1`` bytes, a table
that grows with the corpus and never leaves the executors.  The tree is worked
out in parts, upwards and then downwards.  Texts are scored in chunks, each of which asks for its distinct sequences only.

Sequences that occur only in texts that are not learned from are in the table
with a count of 0, so every text finds all it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spikewatch.llm.chunks import answered, chunk_numbers, distinct, merged, rows, runs, with_answers
from spikewatch.llm.hashing import SPACE_WORDS, words
from spikewatch.session import scratch_path

DEPTH = 4
CHUNK_BYTES = 1 << 25
#: A chunk has a row for each text, and one for each distinct word and byte sequence with its count in the texts learned from.
GATHERED = pa.schema([("chunk", pa.int64()), ("doc", pa.int64()), ("text", pa.string()), ("word", pa.int64()),
                      ("sequence", pa.int64()), ("n", pa.int64())])
EDGE = 255  # stands before and after every text; no UTF-8 text holds this byte
END_WORD = 1
TEXT_BITS = 24  # room beside a byte sequence for the number of its text in a chunk


def byte_sequences(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and each text's end, the byte with the ``depth`` bytes before it, and its text."""
    sizes = np.diff(at)
    framed = np.full(len(data) + depth * (len(sizes) + 1), EDGE, np.uint8)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    framed[np.arange(len(data)) + depth * (owner + 1)] = data
    keys = np.zeros(len(framed) - depth, np.uint64)
    for k in range(depth + 1):
        keys = keys << np.uint64(8) | framed[k:k + len(keys)]
    of = np.repeat(np.arange(len(sizes)), sizes + 1)
    return keys[np.arange(len(of)) + (depth - 1) * of], of


def word_keys(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit number for each word and each text's end, and its text."""
    hashes, bounds = words(data, at, SPACE_WORDS)
    texts = np.arange(len(at) - 1)
    return (np.append(hashes >> np.uint64(1), np.full(len(texts), END_WORD, np.uint64)),
            np.append(np.repeat(texts, np.diff(bounds)), texts))


def _gather(depth: int):
    """Chunks of texts with their distinct words and byte sequences."""
    def asked(chunk: int, parts: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for name, found in parts.items():
            if found:
                keys, n = merged(found)
                yield rows(GATHERED, chunk=np.full(len(keys), chunk), n=n, **{name: keys})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = chunk_numbers()
        chunk, size, parts = next(numbers), 0, {"word": [], "sequence": []}
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for i, j, data, at in runs(batch.column(2)):
                yield rows(GATHERED, doc=batch.column(0)[i:j], text=batch.column(2)[i:j], chunk=np.full(j - i, chunk))
                for name, (keys, of) in (("word", word_keys(data, at)), ("sequence", byte_sequences(data, at, depth))):
                    parts[name].append(distinct(keys, learned[i:j][of]))
                size += len(data)
                if size >= CHUNK_BYTES:
                    yield from asked(chunk, parts)
                    chunk, size, parts = next(numbers), 0, {"word": [], "sequence": []}
        yield from asked(chunk, parts)
    return run


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for ``x >= 0.5``, by Stirling's series seven steps up."""
    z = x + 7
    steps = np.prod([x + k for k in range(7)], axis=0)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(steps)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a run of bits with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class Level:
    """The nodes of one depth, each a context with the bits of the next byte so far.

    ``place`` says to which node each of the rows belongs that the level was made from.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None = None):
        self.keys, self.place = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(self.place, x, len(self.keys)) for x in (zeros, ones))
        self.log_w, self.share = log_estimate(self.zeros, self.ones), np.ones(len(self.keys))
        if split is not None:  # the log probability under the contexts one byte longer
            own, split = self.log_w, np.bincount(self.place, split, len(self.keys))
            self.log_w = np.logaddexp(own, split) - math.log(2)
            self.share = np.exp(own - self.log_w) / 2

    def above(self, depth: int) -> Level:
        """The level of ``depth`` bytes, one less than here."""
        return Level(self.keys & ((1 << 8 * (depth + 1)) - 1), self.zeros, self.ones, self.log_w)

    def mix(self, upper: np.ndarray) -> np.ndarray:
        """The chances of 0 and 1 from all depths down to here, and the share that is left to greater ones.

        ``upper`` is the same for the node above each of this level's nodes.
        """
        own = self.share * np.stack([self.zeros + 0.5, self.ones + 0.5]) / (self.zeros + self.ones + 1)
        return np.vstack([upper[:2] + upper[2] * own, upper[2] * (1 - self.share)])


def lower_levels(part: pa.Table, depth: int) -> tuple[np.ndarray, list[Level]]:
    """The bits of each sequence's last byte, and the levels from ``depth`` up to 2 bytes."""
    keys, n = (part.column(c).to_numpy() for c in ("key", "n"))
    last, step = (keys & 255)[:, None], np.arange(8)
    bits = last >> (7 - step) & 1
    count = np.repeat(n, 8)
    levels = [Level(((keys >> 8 << 8)[:, None] | (256 | last) >> (8 - step)).ravel(), count * (1 - bits.ravel()), count * bits.ravel())]
    for d in range(depth - 1, 1, -1):
        levels.append(levels[-1].above(d))
    return bits, levels


def _upwards(depth: int):
    """What the contexts of one byte must know about those of two bytes and more."""
    def run(part: pa.Table) -> pa.Table:
        last = lower_levels(part, depth)[1][-1]
        keys, place = np.unique(last.keys & 0xFFFF, return_inverse=True)
        return pa.table({"node": keys} | {name: np.bincount(place, x) for name, x in
                                          (("zeros", last.zeros), ("ones", last.ones), ("split", last.log_w))})
    return run


def _downwards(depth: int, top):
    """The log10 probability of each sequence's last byte after the others."""
    def run(part: pa.Table) -> pa.Table:
        nodes, chances = top.value
        bits, levels = lower_levels(part, depth)
        place = np.searchsorted(nodes, levels[-1].keys & 0xFFFF)
        for level in reversed(levels):
            chances, place = level.mix(chances[:, place]), level.place
        return pa.table({"key": part.column("key"), "log_p": np.log10(chances[bits, place.reshape(bits.shape)]).sum(1)})
    return run


def sequence_scores(counts: DataFrame, depth: int) -> DataFrame:
    """``(key, log_p)`` for each byte sequence of ``counts(key, n)``.

    Sequences whose contexts end in the same two bytes form a part of the tree,
    of at most ``256 ** (depth - 1)`` sequences.  Each part is worked out alone,
    once up to its root and once down again.  Between the two, only the nodes of
    the contexts of one byte and none meet, at most ``2 ** 16``.
    """
    spark = counts.sparkSession
    parts = counts.groupBy(F.shiftright("key", 8).bitwiseAND(0xFFFF))
    rows = (parts.applyInArrow(_upwards(depth), "node long, zeros double, ones double, split double").groupBy("node")
            .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("split").alias("split")).toArrow())
    first = Level(*(rows.column(c).to_numpy() for c in ("node", "zeros", "ones", "split")))
    root = first.above(0)
    chances = first.mix(root.mix(np.array([[0.0], [0.0], [1.0]]))[:, root.place])
    return parts.applyInArrow(_downwards(depth, spark.sparkContext.broadcast((first.keys, chances))), "key long, log_p double")


def _score(depth: int, total: int):
    """The scores of a chunk's texts, from the counts of its words and the chances of its byte sequences."""
    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        words_known, seen = answered(known, "word", "value")
        sequences_known, log_p = answered(known, "sequence", "value")
        out = [[np.zeros(0, kind)] for kind in (int, int, float, float)]
        text = texts.column("text").combine_chunks()
        for _, _, data, at in runs(text):
            n = len(at) - 1
            keys, of = word_keys(data, at)
            count = seen[np.searchsorted(words_known, keys.astype(np.int64))]
            out[0].append(np.bincount(of, minlength=n))
            out[1].append(np.bincount(of, count > 0, n).astype(int))
            out[2].append(np.bincount(of, np.log10((count + 1) / total), n))
            keys, of = byte_sequences(data, at, depth)
            both = np.sort(keys << TEXT_BITS | of.astype(np.uint64))
            keys = (both >> TEXT_BITS).astype(np.int64)
            new = np.append(True, keys[1:] != keys[:-1])
            chance = log_p[np.searchsorted(sequences_known, keys[new])][np.cumsum(new) - 1]
            out[3].append(np.bincount((both & ((1 << TEXT_BITS) - 1)).astype(np.int64), chance, n))
        return pa.table({"doc": texts.column("doc")} | dict(zip(("n_tokens", "n_known", "base_score", "score"), map(np.concatenate, out))))
    return run


def score_texts(docs: DataFrame, learn: Column, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a byte model and a word model of the rows where ``learn`` holds.

    Returns one row for each input row: ``id_col``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in the rows learned from),
    ``train_tokens`` (tokens of those rows), ``base_score`` and ``score``, both
    log10 probabilities.  ``base_score`` takes tokens as independent and adds one
    to every count, with one unseen token.  ``score`` is the byte model's, for
    the whole text and its end.  A-Z count as a-z, and words end at ASCII white
    space.  A null text counts as empty: just an end.  A null ``learn`` counts as
    false.  With nothing to learn from, every bit has probability 1/2.  Words are
    told apart by 63-bit hashes.  ``depth`` is 2 to 4 bytes.
    """
    if not 2 <= depth <= 4:
        raise ValueError("depth must be from 2 to 4")
    spark = docs.sparkSession
    path = scratch_path(spark, "scored-texts")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(learn.cast("boolean"), F.lit(False)).alias("learn"),
                 F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_gather(depth), from_arrow_schema(GATHERED)).write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    tokens = stored.where("word is not null").select("chunk", "word", "n")
    sequences = stored.where("sequence is not null").select("chunk", F.col("sequence").alias("key"), "n")

    path = scratch_path(spark, "word-counts")
    tokens.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    path = scratch_path(spark, "sequence-counts")
    sequences.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
    known = sequence_scores(spark.read.parquet(path), depth)

    none = F.lit(None).cast("long")
    known = (tokens.select("chunk", "word").join(counts, "word")
             .select("chunk", "word", none.alias("sequence"), F.col("n").cast("double").alias("value"))
             .unionAll(sequences.select("chunk", "key").join(known, "key").select("chunk", none, "key", "log_p")))
    scored = with_answers(stored.where("n is null").select("chunk", "doc", "text"), known,
                          _score(depth, total.tokens + total.distinct + 1),
                          "doc long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(id_col), "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the seventh of ids that no language model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def document_scores(spark, folder: str) -> DataFrame:
    """The language-model scores of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_texts(docs, ~held_out("doc_id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
