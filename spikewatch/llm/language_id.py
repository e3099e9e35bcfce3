"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the
product of its letters' vectors, each rotated by its place, so nearly all
sequences are orthogonal.  A language's prototype is the sum of the vectors of
its sequences, and so is a document's profile.  The prototype with the largest
cosine to the profile names the language.

The product of a profile with a prototype is the sum of what each of its
sequences contributes.  Those contributions are computed once per sequence, in
a table that only depends on the alphabet, so scoring a text costs one lookup
per letter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

SYMBOLS = 64  # 0: no letter; 1 to 26: a to z; the others share the rest
GRAMS = SYMBOLS ** 3
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """The symbol of each code point; upper and lower case share one."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


@dataclass
class Prototypes:
    """Per language its name and prototype length, and each sequence's product with each prototype."""

    languages: list[str]
    norms: np.ndarray      # (languages,)
    products: np.ndarray   # (GRAMS, languages)
    dimensions: int


def sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first, last, owner, gram, letters)`` for runs of texts.

    ``owner`` and ``gram`` list the letter sequences around every letter;
    ``letters`` counts the letters of each text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
    i, table = 0, letter_codes()
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + BLOCK_CHARS, "right")))
        part = texts[i:j].to_pylist()
        code = table[np.frombuffer(("\n" + "\n".join(part) + "\n").encode("utf-32-le"), np.uint32)].astype(np.int32)
        owner = np.repeat(np.arange(j - i), [len(t) + 1 for t in part])
        at = np.flatnonzero(code[1:-1]) + 1
        gram = (code[at - 1] * SYMBOLS + code[at]) * SYMBOLS + code[at + 1]
        yield i, j, owner[at - 1], gram, np.bincount(owner[at - 1], minlength=j - i)
        i = j


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts of each language in a task, as one sparse row per language."""
    total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        code = names.indices.to_numpy()
        for i, j, owner, gram, _ in sequences(batch.column(0)):
            of = code[i:j][owner]
            for k in np.unique(code[i:j]):
                total[names.dictionary[int(k)].as_py()] += np.bincount(gram[of == k], minlength=GRAMS)
    found = {name: np.flatnonzero(c) for name, c in total.items()}
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([g.astype(np.int32) for g in found.values()], pa.list_(pa.int32())),
         pa.array([total[n][g] for n, g in found.items()], pa.list_(pa.int64()))], ["lang", "grams", "counts"])


def letter_vectors(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))


def gram_vectors(vectors: np.ndarray, first: int) -> np.ndarray:
    """The bound vectors of all sequences that begin with one symbol."""
    pair = (np.roll(vectors, 1, 1)[:, None] * vectors[None]).reshape(SYMBOLS * SYMBOLS, -1)
    return pair * np.roll(vectors[first], 2)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          dimensions: int = 2048, seed: int = 7) -> Prototypes:
    """Bundle a prototype for each language from all labelled rows; null labels are left out.

    Only sequence counts per language reach the Spark driver: at most ``GRAMS``
    for each language.  What all languages share is subtracted, since it tells
    none of them apart.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"),
                                                              F.col(lang_col).cast("string").alias("lang"))
    counts = (labelled.mapInArrow(_count, "lang string, grams array<int>, counts array<long>")
              .select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("x"))
              .groupBy("lang", F.col("x.grams").alias("gram")).agg(F.sum("x.counts").alias("n"))
              .groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("counts")))
    rows = sorted(counts.collect())
    share = np.zeros((len(rows), GRAMS), np.float32)
    for k, r in enumerate(rows):
        share[k, r.grams] = np.asarray(r.counts, np.float64) / sum(r.counts)
    if len(rows) > 1:
        share -= share.mean(0)
    vectors, step = letter_vectors(dimensions, seed), SYMBOLS * SYMBOLS
    prototypes = np.zeros((len(rows), dimensions), np.float32)
    for a in range(SYMBOLS if rows else 0):
        if share[:, a * step:(a + 1) * step].any():
            prototypes += share[:, a * step:(a + 1) * step] @ gram_vectors(vectors, a)
    products = np.zeros((GRAMS, len(rows)), np.float32)
    for a in range(SYMBOLS if rows else 0):
        products[a * step:(a + 1) * step] = gram_vectors(vectors, a) @ prototypes.T
    return Prototypes([r.lang for r in rows], np.linalg.norm(prototypes, axis=1) + 1e-12, products, dimensions)


def cosines(owner: np.ndarray, gram: np.ndarray, count: int, model: Prototypes) -> np.ndarray:
    """The cosine of each text's profile with each prototype.

    Bound vectors are nearly orthogonal, so the profile's squared length is the
    dimension times the sum of squared sequence counts.
    """
    key, times = np.unique(owner.astype(np.int64) * GRAMS + gram, return_counts=True)
    of = key // GRAMS
    length = np.sqrt(model.dimensions * np.bincount(of, times.astype(np.float64) ** 2, count)) + 1e-12
    found = model.products[key % GRAMS] * times[:, None]
    sums = np.stack([np.bincount(of, found[:, k], count) for k in range(len(model.languages))], 1)
    return sums / length[:, None] / model.norms


def _name(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            names, scores = [], []
            for i, j, owner, gram, letters in sequences(batch.column(0)):
                if known.languages:
                    near = cosines(owner, gram, j - i, known)
                    best = near.argmax(1)
                    names += [known.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
                    scores += np.where(letters > 0, near[np.arange(j - i), best].clip(0, 1), 0).tolist()
                else:
                    names += [UNKNOWN] * (j - i)
                    scores += [0.0] * (j - i)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: Prototypes, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``'s columns with ``lang_pred`` and ``score`` (the best cosine, 0 to 1) for every row.

    Whole texts are scored.  Null texts, texts without any letter and all texts
    under a model without languages get ``und`` and 0.  Equal cosines go to the
    language that comes first by name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # GRAMS numbers per language
    rows = docs.select(F.col(text_col).cast("string").alias("__text"), *keep)
    schema = T.StructType(rows.schema.fields[1:]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_name(shared), schema)


def held_out(doc_id) -> Column:
    """Whether a document belongs to the third of ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def predicted_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs.where(~held_out("doc_id")))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
