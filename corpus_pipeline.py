"""From raw documents to packed training sequences, in four stages.

Each stage works on all documents its predecessor kept. ``run`` stores every
result and reads it back, so a lost executor never repeats an earlier stage.

All stages keep columns they do not know, whatever their names, and take an empty table.
A null text has no words and is rejected by the quality rules. Of repeated rows, and of texts
that tie as copies of each other, one document is kept, by the smallest ``doc_id``; rows with a
null or repeated ``doc_id`` are told apart by their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import language_mixture, line_quality, packing, simhash, tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without lines common to many documents."""
    return line_quality.clean(docs)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; their main language becomes ``lang``, which stays as given if no text is labelled."""
    # The given columns travel as one, so none of them can clash with the result.
    given = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("given"))
    found = language_mixture.detect(given, language_mixture.fit(docs), text="given.text")
    main = F.coalesce(F.get("languages.lang", F.lit(0)), "given.lang").alias("lang")
    return found.select(*(main if name == "lang" else F.col("given").getField(name).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
