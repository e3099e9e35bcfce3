"""Operators that weigh texts by corpus-wide counts, against plain versions on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spikewatch.llm import collocations, text_scoring, token_alignment

SCHEMA = "doc_id long, text string, lang string, score double, n long"  # the last two clash with outputs
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
RANDOM = random.Random(11)
ODD = [None, "", " ", "\n", "One", "one", "a  b\tc", "▁lower block", "<|endoftext|> and <s> are plain", "tab\t  two spaces \n  end ",
       "naïve café 你好世界 \U0001f600\U0001f680", "x" * 500, "=-" * 90, "end.\r\n\r\nNext: line!", "I'll we've 12345 3.14", "\x00\x01 control"]


def prose(n: int, words: int = 30) -> str:
    return " ".join(RANDOM.choice(["", "", "", "", ".", ","]).join([f"w{RANDOM.randrange(words)}", ""]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(RANDOM.randrange(1, 90)) for _ in range(40)] + [prose(9000)] + ODD[4:8]
    rows = [(k, t, ["en", "de", None][k % 3], 0.5, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[20:24], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text, r.lang) for r in docs.collect()]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


# ---------------------------------------------------------------- token alignment

def plain_alignment(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    home = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{home}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=f"{home}/piece_bpe_32k.model")
    letters, held, found = token_alignment.byte_letters(), Counter(), []
    for text in texts:
        found.append(None)
        if not text:
            continue
        ids = [one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)]
        cut = [[bytes(letters[c] for c in one.id_to_token(k)) for k in ids[0]],
               [bytes([int(other.id_to_piece(k)[3:5], 16)]) if other.is_byte(k) else other.id_to_piece(k).replace("▁", " ").encode()
                for k in ids[1]]]
        if any(b"".join(side) != (" " + text).encode() for side in cut):
            continue
        ends = [[sum(map(len, side[:k + 1])) for k in range(len(side))] if len(side) < 3000 else running(side) for side in cut]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, at = [], [0, 0]
        for end in common:
            group = []
            for s in (0, 1):
                first = at[s]
                while ends[s][at[s]] != end:
                    at[s] += 1
                at[s] += 1
                group.append(ids[s][first:at[s]])
            groups.append(group)
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        held.update(set(links))
        found[-1] = (ids, groups, links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    return [("", 0, 0, 0, 0, 0, 0) if f is None else
            (";".join("|".join(",".join(map(str, side)) for side in g) for g in f[1]), len(f[0][0]), len(f[0][1]), len(f[1]), len(f[2]),
             sum(held[link] == most[link[0]] for link in f[2]), sum(held[link] for link in f[2])) for f in found]


def running(side: list[bytes]) -> list[int]:
    out, total = [], 0
    for piece in side:
        total += len(piece)
        out.append(total)
    return out


def aligned(docs):
    home = os.environ["TOKENIZER_DIR"]
    return token_alignment.align(docs, f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model")


def test_alignment_equals_plain_version(docs, rows, none):
    want = sorted((doc, *found) for (doc, _, _), found in zip(rows, plain_alignment([t for _, t, _ in rows])))
    assert sorted(map(tuple, aligned(docs).collect())) == want
    assert aligned(none).count() == 0


def test_links_are_counted_in_parts(monkeypatch):
    import numpy as np

    a, b = np.arange(40) % 7, np.arange(60) % 5
    of_a, of_b, doc = np.repeat([0, 1], 20), np.repeat([0, 1], 30), np.repeat([0, 3], 20)
    whole = token_alignment.linked_ids(doc, a, of_a, b, of_b)
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 50)
    parts = token_alignment.linked_ids(doc, a, of_a, b, of_b)
    assert all((x == y).all() for x, y in zip(whole, parts)) and whole[2].sum() == 2 * 20 * 30


# ---------------------------------------------------------------- collocations

def plain_collocations(rows, least: int, longest: int, top: int) -> list[tuple]:
    words, counts = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, count in counts.items():
        phrases = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and n >= count[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((" ".join(p), a, left, right, words[lang], score))
        scored.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, k + 1, *r) for k, r in enumerate(scored[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(2, 2000), (9, 5), (10**6, 5)])
def test_collocations_equal_plain_version(docs, rows, least, top):
    got = collocations.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, least, 5, top)


def test_rare_pairs_of_common_words_are_not_stored(spark, monkeypatch):
    paths, new = {}, collocations.scratch_path
    monkeypatch.setattr(collocations, "scratch_path", lambda session, name: paths.setdefault(name, new(session, name)))
    common = [f"w{k}" for k in range(60)]
    texts = [(f"{a} {b}.", "en") for a in common for b in common] + [("fixed phrase", "en")] * 50
    got = collocations.collocations(spark.createDataFrame(texts, "text string, lang string"), least=50).collect()
    assert [(r.phrase, r.a, r.l, r.r) for r in got] == [("fixed phrase", 50, 50, 50)]
    pairs = spark.read.parquet(paths["occurrences-2"]).where("head is not null").select("head", "tail").distinct()
    assert pairs.count() < 10  # of 3601


def test_frequent_pairs_are_stored_once_whatever_the_partitions(spark, monkeypatch):
    paths, new = {}, collocations.scratch_path
    monkeypatch.setattr(collocations, "scratch_path", lambda session, name: paths.setdefault(name, new(session, name)))
    texts = spark.createDataFrame([(prose(200, 20), "en") for _ in range(320)], "text string, lang string").repartition(16)
    collocations.collocations(texts, least=50, longest=2).collect()
    pairs = spark.read.parquet(paths["occurrences-2"]).where("head is not null").select("head", "tail")
    assert 300 < pairs.distinct().count() <= pairs.count() < 500  # in each of the 16 partitions there are about 400


def test_collocations_of_nothing(none, docs):
    assert collocations.collocations(none).count() == 0
    assert collocations.collocations(docs.where("text is null or trim(text) = ''")).count() == 0


# ---------------------------------------------------------------- language-model scores

class PlainTree:
    """Context-tree weighting by recursion over counts of every context of every depth."""

    def __init__(self, texts: list[bytes], depth: int):
        self.depth, self.count, self.longer, self.weight = depth, defaultdict(lambda: [0, 0]), defaultdict(set), {}
        for text in texts:
            for context, node, bit in self.bits(text):
                for d in range(depth + 1):
                    self.count[context[depth - d:], node][bit] += 1
                    if d:
                        self.longer[context[depth - d + 1:], node].add(context[depth - d:])

    def bits(self, text: bytes):
        framed = b"\xff" * self.depth + text + b"\xff"
        for i in range(self.depth, len(framed)):
            node = 1
            for k in range(7, -1, -1):
                bit = framed[i] >> k & 1
                yield framed[i - self.depth:i], node, bit
                node = 2 * node + bit

    def parts(self, context: bytes, node: int) -> tuple[float, float]:
        """The log probability of the corpus under a context's own estimate, and under the contexts that split it."""
        if (context, node) not in self.weight:
            a, b = self.count.get((context, node), (0, 0))
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            split = None if len(context) == self.depth else sum(self.mixed(*self.parts(c, node)) for c in self.longer[context, node])
            self.weight[context, node] = own, split
        return self.weight[context, node]

    @staticmethod
    def mixed(own: float, split: float | None) -> float:
        return own if split is None else max(own, split) + math.log((math.exp(own - max(own, split)) + math.exp(split - max(own, split))) / 2)

    def chance(self, context: bytes, node: int, bit: int, d: int = 0) -> float:
        key = context[self.depth - d:], node
        counts = self.count.get(key, (0, 0))
        estimate = (counts[bit] + 0.5) / (sum(counts) + 1)
        own, split = self.parts(*key)
        if split is None:
            return estimate
        share = 1 / (1 + math.exp(min(700, split - own)))
        return share * estimate + (1 - share) * self.chance(context, node, bit, d + 1)

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.bits(text))


@pytest.mark.parametrize("depth", [2, 3])
def test_scores_equal_plain_version(docs, rows, depth):
    small = docs.where("coalesce(length(text), 0) < 600")
    texts = [(k, (t or "").translate(LOWER)) for k, t, _ in rows if len(t or "") < 600]
    learned = [t for k, t in texts if k % 4]
    tokens = Counter(w for t in learned for w in [*re.findall(r"[^\x20\x09-\x0D]+", t), None])
    tree, total = PlainTree([t.encode() for t in learned], depth), sum(tokens.values())
    want = []
    for k, t in texts:
        own = [*re.findall(r"[^\x20\x09-\x0D]+", t), None]
        want.append((k, len(own), sum(tokens[w] > 0 for w in own), total,
                     sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in own), tree.score(t.encode())))
    got = sorted(map(tuple, text_scoring.score_texts(small, F.col("doc_id") % 4 != 0, depth).collect()))
    for mine, plain in zip(got, sorted(want), strict=True):
        assert mine[:4] == plain[:4] and mine[4:] == pytest.approx(plain[4:], rel=1e-7)


def test_scores_without_anything_to_learn(docs, none):
    got = text_scoring.score_texts(docs.where("doc_id < 5"), F.lit(None).cast("boolean"), 2).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(1, 0, 0), (1, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert got[4].score == pytest.approx(4 * 8 * math.log10(0.5)) and got[4].base_score == 0
    assert text_scoring.score_texts(none, F.lit(True)).count() == 0


def test_byte_model_tells_prose_from_noise(spark):
    """Held-out prose costs fewer bits per byte than the same bytes shuffled."""
    texts = [prose(60) for _ in range(120)]
    shuffled = ["".join(RANDOM.sample(t, len(t))) for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in text_scoring.score_texts(docs, F.col("doc_id").between(20, 119)).collect()}
    assert sum(got[k] for k in range(20)) > 0.7 * sum(got[120 + k] for k in range(20))
