"""Line-first cleaning: judge lines, remove the failing ones, then judge what is left.

Everything is built-in column functions on one row at a time: no shuffle and no
Python.  A text of n words costs n log n, also where all its words repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of site furniture, in the languages of the corpus.
BOILERPLATE = ("cookie", "javascript", "all rights reserved", "terms of use", "privacy policy", "sign up", "log in",
               "alle rechte vorbehalten", "datenschutz", "tous droits réservés", "todos los derechos reservados")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def line_passes(line: Column) -> Column:
    """The line rules.

    * navigation: three or more separators (``|``), one for every four words;
    * symbols: more than one of ``SYMBOLS`` for every two words;
    * shouting: doubled exclamation marks in every fourth word;
    * boilerplate: at most 30 words with a phrase of site furniture;
    * punctuation: under eight words without a closing mark.
    """
    words = F.size(F.split(F.trim(line), WHITE_SPACE))
    bars = count_of(line, "|")
    loud = F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("!")))
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))
    return ~(((bars >= 3) & (bars * 4 >= words)) | (count_of(line, SYMBOLS) * 2 > words) | (loud * 4 >= words) & (loud > 0)
             | ((words <= 30) & furniture) | ((words < 8) & ~line.rlike(r"[.!?…:;,\"'”»)\]][\x20\x09-\x0D]*$")))


def judge(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
          min_kept_percent: int = 50) -> DataFrame:
    """The base measures, the cleaned text and the verdict for every row.

    Returns the input row as the struct ``row``, so no input name can clash, with
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words inside three-word windows that occur
    more than once), ``base_failed``, ``clean_text`` (the lines that pass, repeats
    left out) and ``kept``.  A document is kept if it has
    ``min_words``, repeats at most ``max_repeat_percent`` of them, and keeps
    ``min_kept_percent`` of its characters after cleaning.  Null and empty texts
    have no words and are rejected.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, text.alias("text")).withColumn("words", words_of(F.col("text")))
    words, windows, places = F.col("words"), F.col("windows"), F.col("places")
    hashes = F.col("hashes")
    rows = rows.withColumn("hashes", F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))))
    # Most texts repeat nothing, and only the others need their windows in order.
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(
        F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    rows = rows.withColumn("places", F.sort_array(F.transform(F.filter(
        windows, lambda x, i: F.equal_null(F.get(windows, i + 1)["h"], x["h"])
        | F.equal_null(F.get(windows, i - 1)["h"], x["h"])), lambda x: x["at"])))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.coalesce(total(F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))),
                   F.lit(0)).cast("long").alias("n_repeat_words"),
        lines.alias("lines"))
    rows = rows.withColumn("distinct", F.array_distinct("lines"))
    rows = rows.withColumn("good", F.filter("distinct", line_passes))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    size = lambda c: total(F.transform(c, lambda x: F.length(x).cast("long")))
    return (rows.withColumn("n_dup_lines", (F.size("lines") - F.size("distinct")).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (size("good") * 100 >= size("lines") * min_kept_percent))
            .withColumn("clean_text", F.array_join("good", "\n"))
            .drop("lines", "distinct", "good"))


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The kept documents with their cleaned text, in the input's columns; ``n_chars`` follows the text."""
    new = {"n_chars": F.length("clean_text").cast("long"), text_col: F.col("clean_text")}
    row = F.struct(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    # A filter would be pushed below the measures and compute them anew for each use; a generator stays above.
    return judge(docs, text_col).select(F.inline(F.when(F.col("kept"), F.array(row))))


def quality_verdicts(spark, folder: str) -> DataFrame:
    """The measures and the verdict for every document."""
    rows = judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept")
