"""Concatenate-and-cut packing of tokenised documents into fixed-length sequences.

All documents form one long stream of token ids, cut every ``length`` ids, so
only the last sequence is short.  Where a document lies in the stream follows
from two prefix sums: ids before it in its partition, and ids in the partitions
before.  Only one number per partition leaves the executors, and no document
is shuffled.  A piece records where a document and a sequence meet, so either
can be rebuilt.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from spikewatch.session import scratch_path

KNOWN_WORDS = 1_400_000  # words a worker remembers before it starts afresh
PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
#: Byte-level vocabularies write bytes without a printable character as the characters from 256 on, in order.
BYTE_LETTERS = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
BATCH_IDS = 4_000_000


class WordTokenizer(dict):
    """A tokenizer that remembers words: ``tokenizer[word]`` is the word's ids as little-endian integers of ``kind``.

    For vocabularies that ignore case, drop white space and never join words:
    the ids of a text are then those of its words, one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.inner = Tokenizer.from_file(path)
        self.merges = self.inner.model
        self.kind, self.code = ("<u2", "H") if self.inner.get_vocab_size() <= 1 << 16 else ("<u4", "I")
        # Plain words can skip normalising and splitting where that gives the same ids.
        self.direct = all(self.plain(w) == self.whole(w) for w in map(str.encode, ("words", "stra\u00dfe", "\u00e9t\u00e9", "a")))

    def whole(self, word: bytes) -> bytes:
        return array(self.code, self.inner.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def plain(self, word: bytes) -> bytes:
        """The ids of a word of lower-case letters, straight from the vocabulary's merges."""
        text = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
        return array(self.code, [t.id for t in self.merges.tokenize(text)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,")
        if not self.direct or not (stem.isalpha() or PLAIN.fullmatch(stem.decode())):
            ids = self.whole(word)
        elif stem == word:
            ids = self.plain(word)
        else:
            ids = self[stem] + self.whole(word[len(stem):])
        self[word] = ids
        return ids

    def ids(self, text: bytes) -> bytes:
        """The ids of a text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if b"<|" in text:  # special tokens are matched before lower-casing, so their upper-case forms are plain text
            return b"".join(self[w] if b"<|" in w else self[w.lower()] for w in text.split())
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _encode(path: str, end_id: int):
    """Ids of each document with the closing id, and the number of ids before it in its partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = tokenizer(path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], words.kind).tobytes()
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "").cast(pa.large_binary())
            for i in range(0, len(texts), 500):
                ids = [words.ids(t.as_buffer().to_pybytes()) + end for t in texts[i:i + 500]]
                counts = np.array([len(x) for x in ids], np.int64) // len(end)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 500], pa.array(ids, pa.binary()), pa.array(counts),
                     pa.array(np.full(len(ids), part, np.int32)), pa.array(starts)],
                    ["doc", "ids", "n", "part", "before"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            out, held = [[] for _ in names], 0
            for doc, ids, n, at in zip(*(batch.column(k) for k in range(4))):
                doc, n, at = doc.as_py(), n.as_py(), at.as_py()
                ids = np.frombuffer(ids.as_buffer(), f"<u{ids.as_buffer().size // n}").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    for to, value in zip(out, (doc, start, size, ids[start:start + size].tobytes(), n, sequence, offset)):
                        to.append(value)
                    start += size
                    held += size
                    if held >= BATCH_IDS:
                        yield _pieces(names, out)
                        out, held = [[] for _ in names], 0
            yield _pieces(names, out)
    return run


def _pieces(names: list[str], columns: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of ``length`` ids.

    Returns one row per piece: ``id_col``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens`` (with the
    closing id), ``sequence_id`` and ``offset`` in the sequence.  Sequences are
    full and gapless but for the last, which the reader pads.  Null and empty
    texts are a lone ``end_id``.  Repeated rows are packed each time they occur.
    The tokenizer must treat white space as a mere separator.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_encode(tokenizer_path, end_id), "doc long, ids binary, n long, part int, before long")
     .write.parquet(path))
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # one row per partition
    ends = np.cumsum([r.n for r in totals])
    first = spark.createDataFrame([(r.part, int(e) - r.n) for r, e in zip(totals, ends)], "part int, first long")
    placed = stored.join(F.broadcast(first), "part").select("doc", "ids", "n", (F.col("first") + F.col("before")).alias("at"))
    return placed.mapInArrow(_cut(length), "doc long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long").withColumnRenamed("doc", id_col)


def packed_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every document's token ids lie in packed sequences, with a checksum of each piece."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
