"""Which languages a text is written in, and in what proportions.

Every word gets a likelihood under each language from its byte trigrams.
Expectation-maximisation then estimates the proportions of the languages in each
document, for its most likely language alone, the two most likely, and so
on; the set with the best likelihood after a penalty per language is kept.

The trigram tables are fitted on about ``max_documents`` different labelled texts per
language, chosen by their hash; copies of a text count once. A table takes 256 KB per language, so
the model is small enough to go to every task. Texts are always read whole.

Defined results: ``und`` with score 0 for a null text or one without a letter,
and for every text if there are no labels; labels of equal likelihood are
taken in alphabetical order; extra columns are kept by :func:`detect`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables

SLOTS = 1 << 16
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
BLOCK_BYTES = 1 << 20


def trigram_slots(raw: np.ndarray) -> np.ndarray:
    """The table slot of the three bytes that end at each byte."""
    padded = np.concatenate([np.full(2, 32, np.uint8), raw]).astype(np.uint32)
    mixed = padded[2:] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA6B) + padded[:-2] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(16)


def raw_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


@dataclass(frozen=True)
class Model:
    """Languages and the log-likelihood of each trigram slot under them, (slots, languages)."""

    languages: list[str]
    scores: np.ndarray


def fit(documents: DataFrame, text: str = "text", label: str = "lang", max_documents: int = 1500) -> Model:
    """Trigram tables from labelled documents; those without label or text are left out."""
    labelled = documents.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull()
    )
    hashed = labelled.select("label", F.xxhash64("text").alias("hash")).distinct()
    totals = {row["label"]: row["count"] for row in hashed.groupBy("label").count().collect()}
    if not totals:
        return Model([], np.zeros((SLOTS, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, max_documents / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.bincount(trigram_slots(raw_bytes(t)), minlength=SLOTS) for t in frame["text"])
        return pd.DataFrame({"label": frame["label"].iloc[:1], "counts": [counts.astype("<f4").tobytes()]})

    chosen = labelled.where(draw < F.element_at(shares, F.col("label"))).distinct()
    rows = sorted(chosen.groupBy("label").applyInPandas(count, "label string, counts binary").collect())
    counts = np.stack([np.frombuffer(row["counts"], "<f4") for row in rows], axis=1) + 0.5
    return Model([row["label"] for row in rows], np.log(counts / counts.sum(0)).astype(np.float32))


def mixtures(texts: list[str], model: Model, penalty: float = 2.0, rounds: int = 6) -> np.ndarray:
    """Proportions of the languages in each text, (texts, languages); every text needs a byte."""
    raws = [raw_bytes(text) for text in texts]
    raw = np.concatenate(raws)
    firsts = np.cumsum([0, *map(len, raws[:-1])])
    begins = np.zeros(len(raw), bool)
    begins[1:] = (raw[:-1] <= 32) & (raw[1:] > 32)
    begins[firsts] = True
    words = np.flatnonzero(begins)
    scores = np.add.reduceat(model.scores[trigram_slots(raw)], words, axis=0) / 3
    best = scores.max(1, keepdims=True)
    likelihood = np.exp(scores - best)
    starts = np.searchsorted(words, firsts)
    sizes = np.diff(starts, append=len(words))
    owner = np.repeat(np.arange(len(texts)), sizes)

    def maximise(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = likelihood * shares[owner]
            total = np.maximum(joint.sum(1, keepdims=True), 1e-30)
            shares = np.add.reduceat(joint / total, starts, axis=0) / sizes[:, None]
        return shares, np.add.reduceat(np.log(total[:, 0]), starts)

    count = len(model.languages)
    full, _ = maximise(np.full((len(texts), count), 1 / count, np.float32))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    chosen, record = full, np.full(len(texts), -np.inf)
    for size in range(1, count + 1):
        allowed = np.where(rank < size, full + 1e-6, 0).astype(np.float32)
        shares, fit = maximise(allowed / allowed.sum(1, keepdims=True))
        value = fit - penalty * size * np.log(sizes + 1)
        better = value > record
        chosen, record = np.where(better[:, None], shares, chosen), np.where(better, value, record)
        if not better.any():
            break
    return chosen


def detect(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``languages``: the languages of each text and their shares, largest first.

    Texts without a letter get an empty list.
    """
    result = "array<struct<lang: string, share: double>>"

    @F.pandas_udf(result)
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            held, size = [], 0
            for place, body in enumerate(batch):
                if body and model.languages and LETTER.search(body):
                    held.append((place, body))
                    size += len(body)
                if held and (size >= BLOCK_BYTES or place == len(batch) - 1):
                    for (at, _), shares in zip(held, mixtures([b for _, b in held], model)):
                        order = np.argsort(-shares, kind="stable")
                        found[at] = [
                            {"lang": model.languages[i], "share": min(1.0, float(shares[i]))} for i in order if shares[i] > 0
                        ]
                    held, size = [], 0
            yield pd.Series(found)

    # Marked so that a filter on the result stays above it instead of running the function a second time.
    return documents.withColumn("languages", languages.asNondeterministic()(F.col(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document; a quarter of them is held out of the fitting."""
    documents = tables.read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(documents.where(~held_out))
    found = detect(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(F.get("languages.lang", F.lit(0)), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("languages.share", F.lit(0)), F.lit(0.0)).alias("score"),
    )
