"""Toxicity of texts, from the labelled examples nearest to them.

A text is a vector of the terms that tell toxic examples from others: words, and
beginnings of words, so that inflected forms count as well. Terms are weighted by
frequency in the text and rarity in the whole collection, and nearness is the
cosine of two vectors. The examples lie in an inverted index in blocks; each term
knows its largest weight in every block. A search opens the blocks in the order of
what they could hold at best, and ends when no other block can hold a nearer
example: the neighbours found are exactly the nearest. Their labels vote, near ones with more
weight, and the neighbours are returned as evidence.

The classifier is fitted on at most ``max_labelled`` rows per label, chosen by the
hash of their key, and ``max_terms`` terms, so the model that goes to every task
has a bounded size. Votes are weighted back to the shares of all labelled rows.
Term rarity is counted over all texts, and every text is read whole, once.

Defined results: a text without any such term (also a null or empty one) gets the
toxic share of the examples without one, and no evidence; so does every text if
nothing tells the labels apart. Null labels are ignored; a key labelled twice is
toxic if one label says so; repeated rows are scored each; extra columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables
from ledgerwarden.llm.words import triples, words

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
KNOWN_WORDS = 200_000
BLOCK = 64


def terms(word: str) -> list[str]:
    """A word and its beginnings, the latter marked with a hyphen."""
    return [word, *(word[:size] + "-" for size in BEGINNINGS if len(word) > size)]


def labelled_sample(labels: DataFrame, max_labelled: int = 10_000) -> DataFrame:
    """Up to ``max_labelled`` rows of each label: ``doc_id``, ``toxic`` and the ``weight`` of a row's label."""
    own = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    own = tables.stored(own, "labels")
    sides = []
    for flag in (0, 1):
        side = own.where(F.col("toxic") == flag)
        weight = max(1.0, side.count() / max_labelled)
        sides.append(side.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).withColumn("weight", F.lit(weight)))
    return tables.stored(sides[0].unionByName(sides[1]), "labelled-sample")


def lexicon(documents: DataFrame, sample: DataFrame, max_terms: int = 20_000, least: float = 20.0, lift: float = 3.0) -> list[str]:
    """The terms at least ``lift`` times as common in toxic examples as in others, the clearest first.

    Their log-likelihood ratio must reach ``least``, so chance finds among rare terms stay out. Texts that
    agree in their smallest hash of three words are mostly copies and count once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = set(WORD.findall((text.as_py() or "").lower()))
                found[toxic].update({term for word in own for term in terms(word)})
            names = list(found[0] | found[1])
            counts = [pa.array([side[name] for name in names], pa.int64()) for side in found]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["term", "clean", "toxic"])

    labelled = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    smallest = F.array_min(triples(words(F.lower("text"))))
    alike = labelled.withColumn("alike", F.coalesce(smallest, F.xxhash64("text"))).dropDuplicates(["alike", "toxic"])
    chosen = tables.stored(alike.select("toxic", "text"), "labelled-texts")
    rows = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(rows) < 2:
        return []
    share = rows[1] / (rows[0] + rows[1])
    both = F.col("clean") + F.col("toxic")
    part = lambda seen, expected: F.when(seen == 0, 0.0).otherwise(seen * F.log(seen / (both * expected)))
    ratio = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    counted = chosen.mapInArrow(count, "term string, clean bigint, toxic bigint")
    totals = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = totals.where((F.col("toxic") * (1 - share) >= lift * F.col("clean") * share) & (ratio >= least)).orderBy(ratio.desc(), "term").limit(max_terms)
    return [row["term"] for row in telling.select("term").collect()]


def vectors(documents: DataFrame, lexicon: list[str]) -> DataFrame:
    """``doc_id`` with the numbers of the lexicon's terms in each text and how often they occur."""
    numbers = {term: number for number, term in enumerate(lexicon)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found, times, ends = array("i"), array("i"), [0]
            for text in batch.column(1):
                own: Counter = Counter()
                for word, count in Counter(WORD.findall((text.as_py() or "").lower())).items():
                    held = known.get(word)
                    if held is None:
                        held = tuple(numbers[term] for term in terms(word) if term in numbers)
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        if len(word) <= BLOCK:
                            known[word] = held
                    for number in held:
                        own[number] += count
                found.extend(own.keys())
                times.extend(own.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int32))) for flat in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "terms", "times"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, terms array<int>, times array<int>")


class Index:
    """Labelled examples as unit vectors in a block-max inverted index."""

    def __init__(self, rarity: np.ndarray, examples: list[tuple[list[int], list[int]]]):
        self.rarity = rarity
        units = [self.unit(*example) for example in examples]
        # Examples with the same leading term become neighbours, so few blocks hold what a search needs.
        self.order = np.array(sorted(range(len(units)), key=lambda i: (int(units[i][0][np.argmax(units[i][1])]), i)), np.int64)
        sizes = [len(units[i][0]) for i in self.order]
        term = np.concatenate([units[i][0] for i in self.order]) if sizes else np.empty(0, np.int64)
        weight = np.concatenate([units[i][1] for i in self.order]) if sizes else np.empty(0)
        place = np.repeat(np.arange(len(sizes)), sizes)
        by_term = np.lexsort((place, term))
        self.place, self.weight, term = place[by_term], weight[by_term], term[by_term]
        blocks = self.place // BLOCK
        fresh = np.ones(len(term), bool)
        fresh[1:] = (np.diff(term) != 0) | (np.diff(blocks) != 0)
        #: Where each term's part of a block starts in the postings, its block, and its largest weight there.
        self.starts = np.append(np.flatnonzero(fresh), len(term))
        self.block = blocks[self.starts[:-1]]
        self.largest = np.maximum.reduceat(self.weight, self.starts[:-1]) if len(term) else np.empty(0)
        self.terms = np.searchsorted(term[self.starts[:-1]], np.arange(len(rarity) + 1))
        self.blocks = -(-len(sizes) // BLOCK)

    def unit(self, terms: list[int], times: list[int]) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.asarray(times, float))) * self.rarity[numbers]
        return numbers, weights / np.linalg.norm(weights)

    def nearest(self, terms: list[int], times: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples that share a term, the nearest first."""
        numbers, weights = self.unit(terms, times)
        bounds, lists = np.zeros(self.blocks), []
        for number, weight in zip(numbers, weights):
            first, last = self.terms[number], self.terms[number + 1]
            bounds[self.block[first:last]] += weight * self.largest[first:last]
            lists.append((first, self.block[first:last], weight))
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if not bounds[block] or (len(places) == count and bounds[block] <= cosines[-1]):
                break
            own = np.zeros(BLOCK)
            for first, blocks, weight in lists:
                at = int(blocks.searchsorted(block))
                if at < len(blocks) and blocks[at] == block:
                    start, stop = self.starts[first + at], self.starts[first + at + 1]
                    own[self.place[start:stop] - block * BLOCK] += weight * self.weight[start:stop]
            hits = np.flatnonzero(own)
            places, cosines = np.append(places, hits + block * BLOCK), np.append(cosines, own[hits])
            best = np.argsort(-cosines, kind="stable")[:count]
            places, cosines = places[best], cosines[best]
        return self.order[places], np.minimum(cosines, 1.0)


@dataclass(frozen=True)
class Model:
    """The index with the key, label and weight of each example, and the toxic share of examples without terms."""

    index: Index
    keys: list
    toxic: np.ndarray
    weight: np.ndarray
    otherwise: float

    def judge(self, terms: list[int], times: list[int], neighbours: int) -> tuple[float, list[dict]]:
        found, cosines = self.index.nearest(terms, times, neighbours) if terms else ((), ())
        if not len(found):
            return self.otherwise, []
        votes = self.weight[found] / (1.05 - cosines)
        # One vote from afar for the share without terms keeps a lone neighbour from being certain.
        score = (votes @ self.toxic[found] + self.otherwise) / (votes.sum() + 1)
        evidence = [{"doc_id": self.keys[i], "toxic": int(self.toxic[i]), "similarity": float(c)} for i, c in zip(found, cosines)]
        return float(score), evidence


def fit(vectors: DataFrame, sample: DataFrame, terms: int) -> Model:
    """The examples of ``sample`` indexed by their vectors; ``terms`` is the size of the lexicon."""
    total = vectors.count()
    seen = np.zeros(terms)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        seen[row["term"]] = row["count"]
    labelled = vectors.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    rows = sorted(labelled.collect(), key=lambda row: row["doc_id"])
    silent = [row for row in rows if not row["terms"]]
    rows = [row for row in rows if row["terms"]]
    share = sum(r["weight"] * r["toxic"] for r in silent) + 0.05, sum(r["weight"] for r in silent) + 1
    return Model(
        Index(np.log((1 + total) / (1 + seen)) + 1, [(row["terms"], row["times"]) for row in rows]),
        [row["doc_id"] for row in rows],
        np.array([row["toxic"] for row in rows], float),
        np.array([row["weight"] for row in rows], float),
        share[0] / share[1],
    )


def score(vectors: DataFrame, model: Model, neighbours: int = 15) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``evidence``, the examples that voted, the nearest first."""
    key = vectors.schema["doc_id"].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.judge(t, n, neighbours) for t, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            kind = pa.list_(pa.struct([("doc_id", batch.schema.field(0).type), ("toxic", pa.int32()), ("similarity", pa.float64())]))
            columns = [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kind)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "evidence"])

    schema = f"doc_id {key}, score double, evidence array<struct<doc_id: {key}, toxic: int, similarity: double>>"
    return vectors.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; the labels of a fifth of them are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents, labels = (tables.read(spark, folder, name) for name in ("documents", "labels"))
    sample = labelled_sample(labels.where(~held_out))
    telling = lexicon(documents, sample)
    found = tables.stored(vectors(documents, telling), "term-vectors")
    scored = score(found, fit(found, sample, len(telling)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
