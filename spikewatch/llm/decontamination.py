"""Benchmark passages in training text, through a positional inverted index.

The index stores, for each document, the positions of every word that occurs in
a benchmark, ordered by word.  It is partitioned by document, as search engines
do, so a phrase is matched where its postings lie and no postings are shuffled.
A search begins with the postings of the phrase's rarest word in the corpus and
keeps the starts that the next word's list, shifted by its offset, confirms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spikewatch.llm.hashing import LETTER_WORDS, blocks, words
from spikewatch.session import scratch_path

MAX_WORDS = 5_000_000  # words of all benchmark texts together; each task holds them


@dataclass
class Phrases:
    """Runs of consecutive benchmark words: their item, their words' numbers, and their lengths."""

    items: list[str]
    item: np.ndarray        # (phrases,)
    terms: np.ndarray       # (phrases, window); -1 beyond a short phrase
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place


def phrases_of(benchmark: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> Phrases:
    """All windows of the benchmark's texts; a text of fewer words is one phrase.

    Benchmarks are small next to a corpus, so they are brought together here;
    more than ``MAX_WORDS`` words are refused and should be searched in parts.
    """
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")) \
        .where("item is not null and text is not null")
    if (rows.agg(F.sum(F.length("text"))).first()[0] or 0) > 4 * MAX_WORDS:
        raise ValueError("the benchmark is too large for one search; pass its items in parts")
    found = rows.distinct().orderBy("item", "text").collect()
    items = sorted({r.item for r in found})
    number = {name: k for k, name in enumerate(items)}
    item, hashes = [], []
    for _, _, data, at in blocks(pa.array([r.text for r in found], pa.string())):
        seen, bounds = words(data, at, LETTER_WORDS)
        hashes += [seen[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    terms = [np.zeros((0, window), np.int64)]
    for r, own in zip(found, hashes):
        at = np.searchsorted(vocabulary, own)
        if len(at) >= window:
            terms.append(np.lib.stride_tricks.sliding_window_view(at, window))
        elif len(at):
            terms.append(np.append(at, np.full(window - len(at), -1))[None])
        item += [number[r.item]] * (max(1, len(at) - window + 1) if len(at) else 0)
    return Phrases(items, np.array(item, np.int64), np.concatenate(terms).astype(np.int64), vocabulary)


def _postings(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for i, j, data, at in blocks(batch.column(1)):
                seen, bounds = words(data, at, LETTER_WORDS)
                term = np.searchsorted(known, seen) if len(known) else np.zeros(len(seen), np.int64)
                hit = np.flatnonzero(known[np.minimum(term, len(known) - 1)] == seen) if len(known) else term[:0]
                doc = np.searchsorted(bounds, hit, "right") - 1
                order = np.lexsort((hit, term[hit], doc))
                ends = np.append(0, np.cumsum(np.bincount(doc, minlength=j - i))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[order].astype(np.int32)))
                         for x in (term[hit], hit - bounds[doc])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(np.diff(bounds), pa.int64()), *lists],
                                                 ["doc", "n_words", "terms", "positions"])
    return run


def build_index(docs: DataFrame, vocabulary: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store ``(doc, n_words, terms, positions)``: each document's postings for the words of a vocabulary.

    Words are runs of letters and digits, A-Z counting as a-z.  Null texts have
    no words.  The index is a Parquet table in the shared folder and can serve
    any number of searches.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-positions")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_postings(spark.sparkContext.broadcast(vocabulary)),
                 "doc long, n_words long, terms array<int>, positions array<int>").write.parquet(path))
    return spark.read.parquet(path)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def intersect(phrases: np.ndarray, rank: np.ndarray, term: np.ndarray, place: np.ndarray,
              span: int, slack: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, start)`` of every match among postings ``(term, place)``.

    ``rank`` numbers the words from the rarest.  With ``slack`` the other words
    may stand anywhere within the phrase's length plus ``slack`` of the rarest
    one, in any order, and ``start`` is the place of the rarest word.
    """
    keys = np.sort(term * span + place)
    order = np.argsort(np.where(phrases >= 0, rank[phrases], len(rank)), axis=1, kind="stable")
    lead = np.take_along_axis(phrases, order[:, :1], 1)[:, 0]
    low, high = np.searchsorted(keys, lead * span), np.searchsorted(keys, (lead + 1) * span)
    counts = high - low
    which = np.repeat(np.arange(len(phrases)), counts)
    start = keys[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)] % span
    if slack is None:
        start = start - order[which, 0]
    for k in range(1, phrases.shape[1]):
        at = order[which, k]
        want = phrases[which, at]
        if slack is None:
            key = want * span + start + at
            found = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
        else:
            reach = (phrases[which] >= 0).sum(1) - 1 + slack
            found = np.searchsorted(keys, want * span + start - reach) < np.searchsorted(keys, want * span + start + reach, "right")
        keep = (want < 0) | found
        which, start = which[keep], start[keep]
    return which, start


def _search(phrases, rank, slack: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, order = phrases.value, rank.value
        window = known.terms.shape[1]
        lengths = (known.terms >= 0).sum(1)
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                sizes = batch.column(1).to_numpy()
                gap = 2 * window + (slack or 0)  # no match reaches into the next document
                begins = gap + np.cumsum(sizes + gap) - sizes - gap
                span = int(begins[-1] + sizes[-1] + gap)
                term = _flat(batch.column(2))
                doc = np.repeat(np.arange(len(sizes)), batch.column(2).value_lengths().to_numpy())
                hits, items = np.zeros(len(sizes), np.int64), [[] for _ in sizes]
                if len(term) and len(known.terms):
                    which, start = intersect(known.terms, order, term, begins[doc] + _flat(batch.column(3)), span, slack)
                    covered = np.zeros(span + 1, np.int64)
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + (lengths[which] if slack is None else 1), -1)
                    of = np.searchsorted(begins, np.flatnonzero(np.cumsum(covered)), "right") - 1
                    hits = np.bincount(of, minlength=len(sizes))
                    pairs = np.unique((np.searchsorted(begins, start, "right") - 1) * len(known.items) + known.item[which])
                    for pair in pairs.tolist():
                        items[pair // len(known.items)].append(known.items[pair % len(known.items)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                    ["doc", "n_words", "n_hit", "items"])
    return run


def find_phrases(index: DataFrame, phrases: Phrases, slack: int | None = None) -> DataFrame:
    """``(doc, n_words, n_hit, items)`` for every indexed document.

    ``n_hit`` counts the words inside any match and ``items`` names the matched
    items in order.  With ``slack`` the words of a phrase need only be near its
    rarest word, and ``n_hit`` counts those rarest words.
    """
    context = index.sparkSession.sparkContext
    counts = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most the vocabulary
    frequency = np.zeros(len(phrases.vocabulary), np.int64)
    for r in counts:
        frequency[r.term] = r["count"]
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    return index.mapInArrow(_search(context.broadcast(phrases), context.broadcast(rank), slack),
                            "doc long, n_words long, n_hit long, items array<string>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      id_col: str = "doc_id", text_col: str = "text", slack: int | None = None) -> DataFrame:
    """Match every window of benchmark words in every document; see ``find_phrases``.

    Documents without words and all documents under an empty benchmark have no
    hits.  Benchmark rows without id or words are left out.
    """
    phrases = phrases_of(benchmark, window)
    return (find_phrases(build_index(docs, phrases.vocabulary, id_col, text_col), phrases, slack)
            .withColumnRenamed("doc", id_col))


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = benchmark_matches(docs, benchmark, window, id_col, text_col).where("n_hit > 0")
    found = found.select(F.col(id_col).alias("__id")).distinct()
    return docs.join(found, docs[id_col].cast("long") == found["__id"], "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """How far benchmark passages cover each document, and which items they come from."""
    found = benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
