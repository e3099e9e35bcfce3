"""Alignment of two tokenisers' tokens, and how firmly the corpus links their ids.

Both tokenisers cut the same bytes.  An as-of join in each direction, keyed by
document, finds for every token the token of the other side that covers its
start.  The two together are all overlaps.  Where an overlap's tokens end at the
same byte, a group of tokens ends, so a group is the least run of tokens that
both sides cut out alike.

Tokens of a group are linked, each with each.  How often two ids are linked is
counted in documents over the whole corpus.  A chunk of documents counts its own
links first and then asks for the corpus-wide counts of its distinct id pairs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spikewatch.llm.chunks import answered, chunk_numbers, rows, with_answers
from spikewatch.session import scratch_path

CHUNK_BYTES = 1 << 20
LINKS_AT_ONCE = 1 << 20
KNOWN_SEGMENTS = 600_000  # segments a worker remembers before it starts afresh
ID_BITS = 18  # an id pair is one number: the first side's id above this many bits of the other's
#: Neither side has a token across the start of a space that follows another character.  A last lone space is not cut off,
#: as pieces cannot be asked for without a text.
SEGMENTS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
IDS = pa.list_(pa.int32())
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: A chunk has a row for each document, and one for each id pair that it links with the number of its documents.
TALLY = pa.schema([("chunk", pa.int64()), ("doc", pa.int64()), ("groups", pa.string()), *((c, pa.int64()) for c in COUNTS),
                   ("pairs", IDS), ("times", IDS), ("pair", pa.int64()), ("n", pa.int64())])
SUMMARY = pa.schema([("doc", pa.int64()), ("groups", pa.string()), *((c, pa.int64()) for c in COUNTS),
                     ("n_best", pa.int64()), ("count_sum", pa.int64())])


def byte_letters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary file; special strings are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.inner = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = dict(zip(ranks.values(), ranks))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.inner.encode_ordinary(text) for text in texts]


class Pieces:
    """A SentencePiece model that puts a space in front of a text and falls back to bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.inner = SentencePieceProcessor(model_file=path)
        self.bytes = {k: bytes([int(self.inner.id_to_piece(k)[3:5], 16)]) if self.inner.is_byte(k)
                      else self.inner.id_to_piece(k).replace("▁", " ").encode() for k in range(self.inner.get_piece_size())}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that start with a space."""
        return self.inner.encode([text[1:] for text in texts], num_threads=1)


class Side:
    """One tokeniser of an alignment, which remembers the ids of the segments that texts are made of."""

    def __init__(self, path: str):
        self.inner = ByteLevel(path) if path.endswith(".json") else Pieces(path)
        if max(self.inner.bytes) >= 1 << ID_BITS:
            raise ValueError(f"{path} has more than {1 << ID_BITS} ids")
        self.sizes = np.zeros(max(self.inner.bytes) + 1, np.int64)
        self.sizes[list(self.inner.bytes)] = [len(b) for b in self.inner.bytes.values()]
        self.known: dict[str, bytes] = {}
        self.inexact: set[str] = set()

    def learn(self, segments: set[str]) -> None:
        if len(self.known) > KNOWN_SEGMENTS:
            self.known, self.inexact = {}, set()
        new = [s for s in segments if s not in self.known]
        for segment, ids in zip(new, self.inner.encode(new)):
            self.known[segment] = array("i", ids).tobytes()
            if b"".join(map(self.inner.bytes.__getitem__, ids)) != segment.encode():
                self.inexact.add(segment)

    def tokens(self, texts: list[list[str]]) -> pd.DataFrame:
        """One row per token: ``doc, id, start, end``, with byte offsets that run on from document to document."""
        joined = [b"".join(map(self.known.__getitem__, segments)) for segments in texts]
        ids = np.frombuffer(b"".join(joined), np.intc).astype(np.int64)
        ends = np.cumsum(self.sizes[ids])
        owner = np.repeat(np.arange(len(texts)), [len(one) // 4 for one in joined])
        return pd.DataFrame({"doc": owner, "id": ids, "start": ends - self.sizes[ids], "end": ends}, copy=False)


@lru_cache(4)
def side(path: str) -> Side:
    """The tokeniser of a ``.json`` (byte-level) or ``.model`` (SentencePiece) file, loaded once per worker."""
    return Side(path)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of every two tokens that share a byte, in the order of the text."""
    left, right = a[["doc", "start"]], b[["doc", "start"]]
    covering = pd.merge_asof(left, right.assign(row=np.arange(len(b))), on="start", by="doc")["row"].to_numpy(np.int64)
    covered = pd.merge_asof(right, left.assign(row=np.arange(len(a))), on="start", by="doc")["row"].to_numpy(np.int64)
    # From one overlap to the next, one side or both move on by a token, so the sum of the two numbers tells them apart.
    union = np.full(len(a) + len(b), -1)
    union[np.arange(len(a)) + covering] = np.arange(len(a))
    union[np.arange(len(b)) + covered] = covered
    place = np.flatnonzero(union >= 0)
    return union[place], place - union[place]


def group_numbers(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token; groups are numbered through all documents."""
    in_a, in_b = overlaps(a, b)
    closes = (a.end.to_numpy()[in_a] == b.end.to_numpy()[in_b]).astype(np.int64)
    group = np.cumsum(closes) - closes
    of_a, of_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    of_a[in_a] = group
    of_b[in_b] = group
    return of_a, of_b


def linked_ids(doc: np.ndarray, a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(document, id pair, times)`` of the links within groups, so many links at once as memory allows."""
    first, partners = np.searchsorted(of_b, of_a, "left"), np.bincount(of_b)[of_a] if len(a) else of_a
    done = np.cumsum(partners)
    found, i = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while i < len(a):
        j = max(i + 1, int(np.searchsorted(done, done[i] - partners[i] + LINKS_AT_ONCE, "right")))
        n = partners[i:j]
        spot = np.repeat(first[i:j] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found.append(np.unique(np.repeat(doc[i:j] << 2 * ID_BITS | a[i:j] << ID_BITS, n) | b[spot], return_counts=True))
        i = j
    keys, times = found[-1]
    if len(found) > 2:
        keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        times = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
    return keys >> 2 * ID_BITS, keys & ((1 << 2 * ID_BITS) - 1), times


def lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """One list for each of ``n`` owners; ``values`` are in the order of their owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


@lru_cache(1)
def labels(bits: int) -> np.ndarray:
    """An id and the mark behind it, as text: ``labels[3 * id + mark]`` for ids of so many bits."""
    return np.array([f"{k}{mark}" for k in range(1 << bits) for mark in ",|;"], "S")


def written(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
    """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
    codes, ends = np.zeros(len(a) + len(b), np.int64), np.cumsum(in_a + in_b)
    from_b = np.repeat(np.tile([False, True], len(in_a)), np.stack([in_a, in_b], 1).ravel())
    codes[~from_b], codes[from_b] = a, b
    codes *= 3
    codes[ends - in_b - 1] += 1
    codes[ends - 1] += 2
    text = labels(ID_BITS)[codes].view(np.uint8)
    return text[text != 0].tobytes()[:-1].decode()


def _align(path_a: str, path_b: str, digest: bool):
    """Chunks of documents: their tokens, the number of tokens of each group, and the id pairs that they link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other, numbers = side(path_a), side(path_b), chunk_numbers()
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            i = 0
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + CHUNK_BYTES, "right")))
                part = [SEGMENTS.split(" " + text) if text else [] for text in texts[i:j].to_pylist()]
                segments = set().union(*part)
                for tokenizer in (one, other):
                    tokenizer.learn(segments)
                if not segments.isdisjoint(inexact := one.inexact | other.inexact):
                    part = [text if inexact.isdisjoint(text) else [] for text in part]
                a, b = one.tokens(part), other.tokens(part)
                of_a, of_b = group_numbers(a, b)
                of, pair, times = linked_ids(a.doc.to_numpy(), a.id.to_numpy(), of_a, b.id.to_numpy(), of_b)
                known, place, held = np.unique(pair, return_inverse=True, return_counts=True)
                n, chunk = j - i, next(numbers)
                cuts_a, cuts_b = (np.searchsorted(side.doc, np.arange(n + 1)) for side in (a, b))
                texts_of, sizes = [], []
                for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
                    in_a, in_b = (np.bincount(g - g[0]) if len(g) else g for g in (of_a[a0:a1], of_b[b0:b1]))
                    text = written(a.id.to_numpy()[a0:a1], b.id.to_numpy()[b0:b1], in_a, in_b)
                    texts_of.append(sha256(text.encode()).hexdigest() if digest and text else text)
                    sizes.append((a1 - a0, b1 - b0, len(in_a), int((in_a * in_b).sum())))
                yield rows(TALLY, doc=batch.column(0)[i:j], chunk=np.full(n, chunk), groups=texts_of,
                           pairs=lists(place.astype(np.int32), of, n), times=lists(times.astype(np.int32), of, n),
                           **dict(zip(COUNTS, map(np.array, zip(*sizes)))))
                yield rows(TALLY, chunk=np.full(len(known), chunk), pair=known, n=held.astype(np.int64))
                i = j
    return run


def _summarise(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a chunk with what the corpus says of their id pairs."""
    _, count, best = answered(known, "pair", "n", "best")
    sums = []
    for pairs, times in zip(docs.column("pairs"), docs.column("times")):
        pairs, times = pairs.values.to_numpy(), times.values.to_numpy().astype(np.int64)
        sums.append((times[best[pairs]].sum(), (times * count[pairs]).sum()))
    n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
    return pa.table([*(docs.column(f.name) for f in list(SUMMARY)[:-2]), n_best, count_sum], schema=SUMMARY)


def align(docs: DataFrame, path_a: str, path_b: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokeniser (``path_a``) and a SentencePiece one (``path_b``) in every text.

    Returns one row for each input row: ``id_col``; ``groups``, the aligned runs
    of ids as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` only the SHA-256 of that
    text in hexadecimal, which takes far less room on the way; the numbers of tokens ``n_a`` and ``n_b``,
    of groups ``n_groups`` and of links ``n_links``; ``n_best``, the links whose
    id pair is linked in more documents than any other pair with its first id,
    ties included; and ``count_sum``, the documents that hold each link's id
    pair, added up over links.  Special tokens' strings are plain text.  Null
    and empty texts, and texts that either side does not cut into their exact
    bytes, have no tokens: an empty text and zeros.  Repeated rows count each
    time, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-groups")
    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_align(path_a, path_b, digest), from_arrow_schema(TALLY)).write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    asked = stored.where("pair is not null").select("chunk", "pair", "n")
    of_first = Window.partitionBy(F.shiftright("pair", ID_BITS))  # as many rows as the other vocabulary has ids, at most
    counts = (asked.groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("best", F.col("n") == F.max("n").over(of_first)))
    known = asked.select("chunk", "pair").join(counts, "pair")
    return (with_answers(stored.where("pair is null").drop("pair", "n"), known, _summarise, from_arrow_schema(SUMMARY))
            .withColumnRenamed("doc", id_col))


def aligned_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How two vocabularies cut every document, with a digest of the aligned groups."""
    home = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    aligned = align(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(home, "byte_bpe_50k.json"),
                    os.path.join(home, "piece_bpe_32k.model"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
