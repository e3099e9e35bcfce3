"""Licences in texts, by patience alignment with notices and whole licence texts.

A notice may be worded a little differently in each text.  Words that occur once
in the text and once in the template are anchors.  The longest run of anchors in
the same order fixes the alignment, and the gaps between them are aligned the
same way.  Coverage is the share of the template's words that are aligned.

A text may hold a notice several times, and then none of its words occurs once.
So each place of the template's words that are rarest in the text is taken as
the first anchor in turn, and the words before and after it are aligned.

Neighbouring licences differ in a word or a number only, so a template marks the
words that tell its licence from others.  An alignment counts if it has them in a row.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spikewatch.llm.hashing import LETTER_WORDS, blocks, words
from spikewatch.llm.license_notices import FAMILIES, common_notices

NOTICES = common_notices()
#: Templates of more words are whole licences.
NOTICE_WORDS = 100


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, ordered by their first number, whose second numbers rise."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, (_, y) in enumerate(pairs):
        k = bisect_left(tops, y)
        before.append(at[k - 1] if k else -1)
        tops[k:k + 1], at[k:k + 1] = [y], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def aligned(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Places ``(in text, in template)`` of aligned words, in order."""
    out, tasks = [], [(0, len(text), 0, len(template))]
    while tasks:
        a, b, c, d = tasks.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        spot = {template[j]: j for j in range(c, d)}
        anchors = longest_rising([(i, spot[text[i]]) for i in range(a, b)
                                  if here[text[i]] == 1 and there.get(text[i]) == 1])
        out += anchors
        for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            if anchors:
                tasks.append((i + 1, k, j + 1, m))
    return sorted(out)


class Template(NamedTuple):
    """A notice or licence text as word hashes; ``mark`` is the range of the words that tell it from others."""

    name: str
    words: list[int]
    mark: range
    spare: int  # how many words may be missing
    anchors: dict[int, int]  # the places of the words that occur once


class Shelf(NamedTuple):
    """Templates of like length, and how often each has each word of their vocabulary."""

    templates: list[Template]
    vocabulary: np.ndarray
    counts: np.ndarray


def shelves(templates: dict[str, tuple[str, ...]], min_coverage: float) -> list[Shelf]:
    """Notices and whole licences apart, since the latter have far more words."""
    known = []
    for name, notices in templates.items():
        for notice in notices:
            (_, _, data, at), = blocks(pa.array(re.split("[{}]", notice)))
            found, bounds = words(data, at, LETTER_WORDS)
            own, often = found.tolist(), Counter(found.tolist())
            spare = int(len(own) * (1 - min_coverage) + 1e-9)
            known.append(Template(name, own, range(int(bounds[1]), int(bounds[2])), spare,
                                  {w: j for j, w in enumerate(own) if often[w] == 1}))
    out = []
    for group in ([t for t in known if len(t.words) <= NOTICE_WORDS], [t for t in known if len(t.words) > NOTICE_WORDS]):
        if group:
            vocabulary = np.unique(np.concatenate([np.array(t.words, np.uint64) for t in group]))
            counts = [np.bincount(np.searchsorted(vocabulary, np.array(t.words, np.uint64)), minlength=len(vocabulary)) for t in group]
            out.append(Shelf(group, vocabulary, np.array(counts, np.float32)))
    return out


def candidates(shelf: Shelf, seen: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Template]]:
    """``(text, template)`` where the text has enough of the template's words, in whatever order, to cover it."""
    place = np.searchsorted(shelf.vocabulary, seen).clip(0, len(shelf.vocabulary) - 1)
    known = np.flatnonzero(shelf.vocabulary[place] == seen)
    held = np.zeros((len(bounds) - 1, len(shelf.vocabulary)), np.float32)
    held[np.searchsorted(bounds, known, "right") - 1, place[known]] = 1
    least = np.array([len(t.words) - t.spare for t in shelf.templates], np.float32)
    for doc, k in np.argwhere(held @ shelf.counts.T >= least).tolist():
        yield doc, shelf.templates[k]


def alignments(text: list[int], places: dict[int, list[int]], template: Template) -> Iterator[dict[int, int]]:
    """The alignments of a template with the stretches of a text around its rarest words, as places in the text by places in it.

    If more words than may be missing are tried, one of them is in every alignment that covers enough.
    """
    own, size, mark, spare = template.words, len(template.words), template.mark, template.spare
    tried, shifts = set(), []
    rarest = sorted(template.anchors, key=lambda w: len(places.get(w, ())))[:spare + 1]
    for word in rarest:
        j = template.anchors[word]
        for k in places.get(word, ()):
            if size > NOTICE_WORDS:  # one alignment for each copy of a whole licence
                if all(abs(k - j - s) > spare for s in shifts):
                    shifts.append(k - j)
                    start = max(0, k - j - spare)
                    yield {y: start + x for x, y in aligned(text[start:k - j + size + spare], own)}
            elif (j, k) not in tried:
                start = max(0, k - j - min(j, mark.start) - max(0, j - mark.stop))
                end = k + size - j + max(0, mark.start - j - 1) + size - max(mark.stop, j + 1)
                near = set(text[start:end])
                if sum(w not in near for w in own) <= spare:
                    found = {j: k}
                    found.update((y, start + x) for x, y in aligned(text[start:k], own[:j]))
                    found.update((j + 1 + y, k + 1 + x) for x, y in aligned(text[k + 1:end], own[j + 1:]))
                    tried.update(found.items())
                    yield found


def _scan(templates: dict[str, tuple[str, ...]], min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shelves(templates, min_coverage)
        for batch in batches:
            for i, j, data, at in blocks(batch.column(1)):
                seen, bounds = words(data, at, LETTER_WORDS)
                pairs = defaultdict(list)
                for shelf in known:
                    for doc, template in candidates(shelf, seen, bounds):
                        pairs[doc].append(template)
                best: list[dict[str, float]] = [{} for _ in range(j - i)]
                for doc, likely in pairs.items():
                    text, places, named = seen[bounds[doc]:bounds[doc + 1]].tolist(), defaultdict(list), defaultdict(list)
                    for k, word in enumerate(text):
                        places[word].append(k)
                    for template in likely:
                        first, last = template.mark[0], template.mark[-1]
                        for found in alignments(text, places, template):
                            if (len(found) >= len(template.words) - template.spare and first in found and last in found
                                    and found[last] - found[first] == last - first and all(m in found for m in template.mark)):
                                named[found[first]].append((len(template.mark), template.name, len(found) / len(template.words)))
                    for here in named.values():
                        longest = max(here)[0]  # a longer name that stands here is the right one
                        for size, name, share in here:
                            if size == longest:
                                best[doc][name] = max(share, best[doc].get(name, 0))
                for own in best:
                    for name in FAMILIES & own.keys():
                        if any(other.startswith(name + "-") for other in own):
                            del own[name]  # another notice tells the version
                found = [[{"license": n, "coverage": c} for n, c in sorted(b.items(), key=lambda x: (-x[1], x[0]))] for b in best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(found, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64())])))],
                    ["doc", "licenses"])
    return run


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = NOTICES, min_coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``licenses(license, coverage)``, the best covered first, for every row.

    Whole texts are scanned.  Words are runs of letters and digits, A-Z counting
    as a-z.  Null and empty texts have no licences.  A licence named without its
    version is left out where the text also names one of its versions.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.mapInArrow(_scan(dict(templates), min_coverage), f"doc {kind}, licenses array<struct<license:string,coverage:double>>")
            .withColumnRenamed("doc", id_col))


def document_licenses(spark, folder: str) -> DataFrame:
    """The licences that each document names, and the best covered one."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    first = F.get("licenses", F.lit(0))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), first["license"].alias("license"),
                        F.coalesce(first["coverage"], F.lit(0.0)).alias("coverage"),
                        F.transform("licenses", lambda x: x["license"]).alias("licenses"))
