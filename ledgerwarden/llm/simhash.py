"""Near copies by SimHash, found through an inverted index of byte positions.

The fingerprint of a text is the bitwise majority of the hashes of its word
shingles. Two fingerprints within three bits differ in at most three of
their eight bytes, so at least five bytes are equal in place, four of them
among the first seven. The index lists fingerprints under every choice of four
of those positional bytes. Of each pair that meets, the shared positional bytes
are tallied; pairs with the guaranteed five are then verified bit by bit. Equal
fingerprints are collapsed before, so copies cost nothing, and four bytes to a
list keep unrelated fingerprints apart even in very large collections.

Defined results: a null text counts as empty, and texts without words all have
fingerprint zero and are linked; texts with fewer words than a shingle use
all their words; repeated rows share a component; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables
from ledgerwarden.llm.components import components

SEED = 42
BYTES = 8
BLOCK = 1 << 16


def simhash(text: str, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed number."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    stops = ends[width - 1 :].tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for first in range(0, len(starts), BLOCK):
        some = slice(first, first + BLOCK)
        raw = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[some], stops[some])])
        votes += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every document."""
    body = F.coalesce("text", F.lit(""))
    given = documents.select("doc_id", F.xxhash64(body).alias("text_hash"), body.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(text.as_py(), shingle) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["doc_id", "text_hash", "fingerprint"])

    key = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {key}, text_hash bigint, fingerprint bigint")


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints at most ``max_bits`` apart."""
    shared = BYTES - max_bits
    if not 1 < shared < BYTES:
        raise ValueError("max_bits must lie between 1 and 6")
    byte = [F.lit(0xFF << 8 * place if place < BYTES - 1 else -1 << 8 * place) for place in range(BYTES)]
    lists = F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("a").bitwiseAND(reduce(Column.bitwiseOR, [byte[p] for p in places])).alias("bytes"))
        for i, places in enumerate(combinations(range(BYTES - 1), shared - 1))
    ])
    index = fingerprints.select(F.col("fingerprint").alias("a")).distinct().select("a", F.explode(lists).alias("e"))
    index = index.select("a", "e.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    tally = reduce(Column.__add__, [(differing.bitwiseAND(one) == 0).cast("int") for one in byte])
    # Spark expects few rows of an exploded array and would broadcast the whole index.
    met = index.join(index.withColumnRenamed("a", "b").hint("merge"), ["positions", "bytes"]).where(F.col("a") < F.col("b"))
    return met.where(tally >= shared).where(F.bit_count(differing) <= max_bits).select("a", "b").distinct()


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its fingerprint, ``component_id``, the smallest doc_id it reaches, and ``root``.

    The root is a fingerprint and tells components apart even if ids are null or repeated.
    Every side of these joins grows with the documents, so none is broadcast.
    """
    own = tables.stored(fingerprints(documents, shingle), "simhash")
    smallest = own.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = components(near_pairs(own, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = smallest.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = placed.select("fingerprint", "root").join(least.hint("merge"), "root")
    return own.join(groups.hint("merge"), "fingerprint")


def drop_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    groups = near_copies(documents, shingle, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root", "component_id").agg(
        F.min("text_hash").alias("kept_hash")
    )
    # The given columns travel as one, so none of them can clash with those used here.
    given = documents.select(F.struct("*").alias("given"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    kept = given.join(first.hint("merge"), F.col("id").eqNullSafe(F.col("component_id")) & (F.col("hash") == F.col("kept_hash")))
    return kept.dropDuplicates(["root"]).select("given.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document, for three-word shingles and three bits."""
    found = near_copies(tables.read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
