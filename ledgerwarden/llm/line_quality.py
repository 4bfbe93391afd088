"""Quality rules: text statistics and cross-document line frequency.

Boilerplate shows up as lines that many documents of one host share. Lines
are normalised and hashed, the distinct documents holding each line are
counted per host, lines above the limit are removed, and a document left
with too few of its words is rejected. Copies must not turn their own content
into boilerplate: equal texts count once, and a line is left alone when most
of its documents are near copies of one another. Near copies have a resemblance
of ``near_copy`` at least, estimated from the smallest hashes of their three-word
windows. One equal hash is not enough: pages that are mostly footer often have that.

All steps are built-in Spark functions. The per-document measures are stored
once, without the texts; what is shuffled afterwards are line hashes, counted
before they meet, so a line found in a third of all documents costs one row
per task.

Defined results: a null text counts as empty and fails the length rule; a null
host is a host of its own; repeated rows are judged alike; extra columns pass
through :func:`clean` untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables
from ledgerwarden.llm.words import BLANKS, triples, words, words_in_repeated_triples

SYMBOLS = "#*$%&|<>"
SKETCH = 64


@dataclass(frozen=True)
class Limits:
    """Thresholds of the quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents_per_line: int = 10
    min_share_left: float = 0.2
    near_copy: float = 0.8


def line_hashes(text: Column) -> Column:
    """Hash and number of words of each line that has a word, normalised (case, blanks)."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda line: F.length(F.trim(F.regexp_replace(line, BLANKS, " "))) > 0)
    normal = F.transform(lines, lambda line: F.trim(F.regexp_replace(line, BLANKS, " ")))
    return F.transform(
        normal,
        lambda line: F.struct(
            F.xxhash64(line).alias("line"),
            (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("n"),
        ),
    )


def measure(documents: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per document with its statistics, line hashes and near-copy sketch; no text."""
    body = F.coalesce(F.col(text), F.lit(""))
    raw_lines = F.transform(
        F.filter(F.split(body, "\n"), lambda line: F.length(F.regexp_replace(line, BLANKS, "")) > 0),
        lambda line: F.xxhash64(line),
    )
    return (
        documents.select(
            F.col(key).alias("key"),
            F.col(host).alias("host"),
            F.xxhash64(body).alias("text_hash"),
            words(body).alias("words"),
            F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
            raw_lines.alias("raw_lines"),
            line_hashes(body).alias("lines"),
        )
        .withColumn("triples", triples(F.col("words")))
        .withColumn("smallest", F.slice(F.sort_array(F.array_distinct("triples")), 1, SKETCH))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "key",
            "host",
            "text_hash",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            "n_symbols",
            (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("bigint").alias("n_dup_lines"),
            words_in_repeated_triples(F.col("triples")).alias("n_repeat_words"),
            F.coalesce(F.get("smallest", F.lit(0)), F.col("text_hash")).alias("least"),
            F.transform("smallest", lambda h: h.bitwiseAND(0x7FFFFFFF).cast("int")).alias("sketch"),
            "lines",
        )
    )


def with_copy_group(measures: DataFrame, limits: Limits) -> DataFrame:
    """Adds ``copies``, equal for near copies of one host if they are enough to protect a line.

    Documents with the same smallest window hash are compared with one of them, which
    has the first few hashes that most of them have.
    """
    start = F.xxhash64(F.slice("sketch", 1, 4)).alias("start")
    texts = measures.select("host", "least", start, "text_hash").distinct()
    starts = texts.groupBy("host", "least", "start").agg(F.count("*").alias("n"), F.min("text_hash").alias("text_hash"))
    groups = starts.groupBy("host", "least").agg(F.sum("n").alias("n"), F.max(F.struct("n", "text_hash")).alias("most"))
    groups = groups.where(2 * F.col("n") > limits.max_documents_per_line)
    # Stored, the few groups have a known size and are broadcast; the measures stay where they are.
    models = tables.stored(groups.select(F.col("host").alias("at"), F.col("most.text_hash").alias("model")), "copy-models")
    found = measures.join(models, F.col("host").eqNullSafe(F.col("at")) & (F.col("text_hash") == F.col("model")))
    found = found.groupBy("at", F.col("least").alias("shared")).agg(F.min("sketch").alias("model sketch"))
    near = measures.join(
        tables.stored(found, "copy-sketches"), F.col("host").eqNullSafe(F.col("at")) & (F.col("least") == F.col("shared")), "left"
    )
    both, either = F.array_intersect("sketch", "model sketch"), F.array_union("sketch", "model sketch")
    alike = F.size(both) >= limits.near_copy * F.size(either)
    return near.withColumn("copies", F.when(alike, F.col("least")).otherwise(F.col("text_hash")))


def common_lines(measures: DataFrame, limits: Limits) -> DataFrame:
    """Lines per host found in more distinct documents than allowed."""
    grouped = with_copy_group(measures, limits)
    seen = grouped.select("host", "copies", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    texts = seen.distinct()
    alike = texts.groupBy("host", "line", "copies").agg(F.count("*").alias("n"))
    per_line = alike.groupBy("host", "line").agg(F.sum("n").alias("n_documents"), F.max("n").alias("n_alike"))
    return per_line.where(
        (F.col("n_documents") > limits.max_documents_per_line) & (2 * F.col("n_alike") <= F.col("n_documents"))
    )


def judge(measures: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The measured documents with ``base_failed``, ``removed`` line hashes and ``kept``."""
    common = common_lines(measures, limits).select(F.col("host").alias("at"), F.col("line").alias("common"))
    lines = measures.select("row", "host", F.explode("lines").alias("own"))
    removed = (
        lines.join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("own.line") == F.col("common")))
        .groupBy("row")
        .agg(F.sum("own.n").alias("n_removed"), F.collect_set("common").alias("removed"))
    )
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    return (
        measures.drop("lines", "least", "sketch")
        .join(removed, "row", "left")
        .withColumn("n_left", left)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (F.col("n_left") >= limits.min_share_left * F.col("n_words")))
    )


def clean(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, without their common lines; columns as given."""
    verdicts = judge(tables.stored(measure(documents), "line-quality"), limits).where("kept")
    verdicts = verdicts.groupBy("key", "host", "text_hash").agg(F.first("removed").alias("removed"))
    given = documents.columns
    hashed = documents.select(F.struct("*").alias("d"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    joined = hashed.alias("a").join(
        verdicts.alias("b"),
        (F.col("a.text_hash") == F.col("b.text_hash"))
        & F.col("a.d.doc_id").eqNullSafe(F.col("b.key"))
        & F.col("a.d.source").eqNullSafe(F.col("b.host")),
    )
    normal = lambda line: F.xxhash64(F.trim(F.regexp_replace(F.lower(line), BLANKS, " ")))
    kept_lines = F.filter(F.split("d.text", "\n"), lambda line: ~F.array_contains("removed", normal(line)))
    text = F.when(F.col("removed").isNull(), F.col("d.text")).otherwise(F.array_join(kept_lines, "\n"))
    cleaned = joined.select("d.*", text.alias("cleaned text"))
    columns = {"text": F.col("cleaned text"), "n_chars": F.length("cleaned text").cast("bigint")}
    return cleaned.select([columns.get(name, F.col(f"`{name}`")).alias(name) for name in given])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    measures = tables.stored(measure(tables.read(spark, folder, "documents")), "line-quality")
    return judge(measures).select(
        F.col("key").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_left",
    )
