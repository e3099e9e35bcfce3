"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``.  ``run`` writes every stage's result
as Parquet in the shared checkpoint folder and reads it back, so a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from spikewatch.llm.decontamination import without_benchmarks
from spikewatch.llm.jaccard_join import one_of_each_group
from spikewatch.llm.language_id import UNKNOWN, identify, learn
from spikewatch.llm.packing import pack
from spikewatch.llm.quality_rules import clean
from spikewatch.session import scratch_path


#: The least cosine between a text and its language.  Held-out documents of the learned languages reach 0.069 even
#: with a single word; texts in other languages and random letters stay below 0.05.
MIN_SCORE = 0.06


def name_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the labelled languages, and write the recognised language of the others.

    Without any labelled document there is nothing to go by, and all are kept.
    """
    model = learn(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    named = identify(rows, model, keep=("row",)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
    return named.select(*[(F.col("lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and drop documents that lose too much or fail the base rules."""
    return clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return one_of_each_group(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmarks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and cut them into sequences of 2048 ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("language", name_language), ("quality", clean_lines), ("near copies", drop_near_copies),
          ("decontamination", drop_benchmarks), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
