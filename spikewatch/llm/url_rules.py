"""URL filtering by mined association rules and a list of fixed rules.

Frequent-pattern mining finds combinations of URL tokens that go with unwanted
pages.  Rules with enough support and confidence are kept, and a rule that a
shorter one already covers is dropped.  They are matched through an inverted
index from a rule's rarest token to the rule.  Fixed allow and block rules for
hosts and paths come first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

BAD = "=unwanted"
#: (verdict, host and path): the rule fits the host, all its subdomains, and paths that begin with the path.
FIXED_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
               ("allow", "com/fr/"), ("block", "com/de/"))


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels and their words, the host's ending, and the path's words without numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(host, r"[.-]"), lambda x: F.concat(F.lit("word:"), x))
    steps = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: ~x.rlike(r"^\d*$")),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts, steps), lambda x: ~x.rlike(r":$")))


def index_rules(rules: Iterable[frozenset[str]]) -> dict[str, list[frozenset[str]]]:
    """Each rule under one of its tokens, the one that fewest rules have."""
    rules = list(rules)
    uses = Counter(t for own in rules for t in own)
    index: dict[str, list[frozenset[str]]] = {}
    for own in rules:
        index.setdefault(min(own, key=lambda t: (uses[t], t)), []).append(own)
    return index


def mine_rules(labelled: DataFrame, min_confidence: float, min_rows: int = 20,
               min_evidence: float = 9.0) -> list[tuple[list[str], float]]:
    """``(tokens, confidence)`` of the rules that ``labelled(tokens, bad)`` supports, the surest first.

    A rule's tokens occur together on ``min_rows`` unwanted pages at least,
    whatever the number of rows, so small hosts of a large crawl are found too.
    The rule must also be surer than the share of unwanted rows, with a
    likelihood ratio statistic above ``min_evidence`` (9: three standard
    deviations), else it only repeats that share.
    """
    count, unwanted = labelled.agg(F.count("*"), F.count_if("bad")).first()
    if unwanted < min_rows or unwanted == count:
        return []
    base = unwanted / count
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=(min_rows - 0.5) / count, minConfidence=min_confidence).fit(baskets)
    sure, rows = F.col("confidence"), F.col("support") * count / F.col("confidence")
    evidence = 2 * rows * (sure * F.log(sure / base) + F.when(sure < 1, (1 - sure) * F.log((1 - sure) / (1 - base))).otherwise(0))
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
             .where((sure > base) & (evidence > min_evidence))
             .select("antecedent", "confidence").collect())
    kept: list[tuple[list[str], float]] = []
    index: dict[str, list[frozenset[str]]] = {}
    for r in sorted(rules, key=lambda r: (len(r.antecedent), -r.confidence, sorted(r.antecedent))):
        own = frozenset(r.antecedent)
        if not any(rule <= own for t in own for rule in index.get(t, ())):
            kept.append((sorted(own), r.confidence))
            index.setdefault(min(own), []).append(own)
    return sorted(kept, key=lambda r: (-r[1], r[0]))


def matches_mined(rules: list[tuple[list[str], float]], tokens: Column) -> Column:
    """Whether all tokens of any rule are among ``tokens``.

    Only the rules that the index lists under a URL's own tokens are compared,
    so the time for a URL does not grow with the number of rules.
    """
    if not rules:
        return F.lit(False)
    index = index_rules(frozenset(own) for own, _ in rules)

    def matches(found):
        return any(own.issubset(found) for t in found for own in index.get(t, ()))

    return F.udf(matches, "boolean")(tokens)


def fixed_rule(host: Column, path: Column, rules=FIXED_RULES) -> tuple[Column, Column]:
    """The longest fitting fixed rule and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
               min_confidence: float = 0.5, min_rows: int = 20, rules=FIXED_RULES) -> DataFrame:
    """Allow or block every URL: by the longest fixed rule that fits, else by the mined rules.

    ``labelled(url, bad)`` has URLs known to be wanted or not; null labels are
    left out.  Returns ``id_col``, ``host``, ``path``, ``rule`` (null where none
    fits) and ``verdict`` for every row.  A null URL, or one without ``://``, has
    an empty host and path and is allowed.
    """
    known = labelled.where("bad is not null").select(tokens_of(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "bad")
    mined = mine_rules(known, min_confidence, min_rows)
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, said = fixed_rule(F.col("host"), F.col("path"), rules)
    found = F.when(matches_mined(mined, tokens_of(F.col("host"), F.col("path"))), "block").otherwise("allow")
    return rows.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(said, found).alias("verdict"))


def url_verdicts(spark, folder: str) -> DataFrame:
    """Judge the URL of every page, learning from the labels of the documents that URLs name by number."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("doc"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    named = pages.select("url", F.regexp_extract("url", r"://[^/]*/[a-z]+/(\d{1,18})", 1).try_cast("long").alias("doc"))
    return judge_urls(pages, named.join(labels, "doc").select("url", "bad"))
