"""Token-id files compressed with a grammar of repeated pairs (Re-Pair).

Documents are encoded, ended with ``end_id`` and stored in ascending key order
as shards, one Parquet row each: again and again the frequent pairs of
neighbouring symbols are replaced by new symbols. A shard holds

* ``symbols``: what is left of the ids (little-endian unsigned 32-bit);
* ``rules``: the two symbols behind each new symbol, numbered from ``first_rule``;
* ``spans``: how many ids each new symbol stands for, so that any range of
  ids is found and decoded without expanding what comes before it;
* ``keys`` and ``lengths``: its documents, each whole; a shard is closed once it
  has ``shard_ids`` ids, so only a longer document makes a larger shard.

One shuffle orders the texts by key range. Each task writes its range as it
streams by and numbers ids within it; the few range totals then give the
position of every document in the whole collection.

Defined results: a null or empty text is its end id alone; rows with equal keys
keep any order among themselves; an empty table gives no shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwarden.llm import tables, tokens
from ledgerwarden.sources import store

SHARD_IDS = 1 << 20


def without_overlaps(at: np.ndarray, number: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs that overlap the more frequent one, so that copies of a passage are folded alike."""
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    chosen = []
    while len(at):
        gain, touching = np.diff(rank[number]), np.diff(at) == 1
        wins = np.ones(len(at), bool)
        wins[:-1] &= ~(touching & (gain > 0))
        wins[1:] &= ~(touching & (gain < 0))
        chosen.append((at[wins], number[wins]))
        near = wins.copy()
        near[:-1] |= touching & wins[1:]
        near[1:] |= touching & wins[:-1]
        at, number = at[~near], number[~near]
    return np.concatenate([c[0] for c in chosen]), np.concatenate([c[1] for c in chosen])


def frequent_pairs(symbols: np.ndarray, open_at: np.ndarray, least: int, by_count: bool) -> tuple[np.ndarray, ...]:
    """All places of frequent pairs; those without overlaps, the pair's number at each, and the pairs (n, 2).

    Only the places ``open_at`` are looked at. Pair and place are sorted as one number.
    """
    width, bits = np.uint64(int(symbols.max()).bit_length()), np.uint64(len(symbols).bit_length())
    if 2 * width + bits > 64:
        raise ValueError("a shard holds too many ids for its vocabulary")
    placed = (symbols[open_at].astype(np.uint64) << width | symbols[open_at + 1]) << bits | open_at.astype(np.uint64)
    placed.sort()
    pairs, at = placed >> bits, placed & ((np.uint64(1) << bits) - np.uint64(1))
    starts = np.flatnonzero(np.diff(pairs, prepend=np.uint64(2**64 - 1)))
    counts = np.diff(starts, append=len(pairs))
    often = counts >= least
    pairs, at = pairs[starts[often]], at[np.repeat(often, counts)]
    counts = counts[often]
    number = np.repeat(np.arange(len(pairs), dtype=np.uint64), counts)
    placed = np.sort(at << bits | number)
    at, number = (placed >> bits).astype(np.int64), (placed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    everywhere = at
    if len(at):  # of neighbouring places every other one, from the left; by count, only where one pair repeats
        fresh = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (by_count & (np.diff(number, prepend=-1) != 0)))
        run = np.arange(len(at)) - np.repeat(fresh, np.diff(fresh, append=len(at)))
        at, number = at[run % 2 == 0], number[run % 2 == 0]
        if by_count:
            at, number = without_overlaps(at, number, counts)
    used = np.bincount(number, minlength=len(pairs)) > 0
    pairs = pairs[used]
    return everywhere, at, (np.cumsum(used) - 1)[number], np.stack([pairs >> width, pairs & ((np.uint64(1) << width) - np.uint64(1))], axis=1).astype(np.uint32)


def compress(ids: np.ndarray, first_rule: int, least: int = 12) -> tuple[np.ndarray, ...]:
    """Replaces frequent pairs until none is left: the remaining symbols, the rules (n, 2) and the ids each stands for.

    After the first round only pairs with a new symbol or that were frequent before are
    counted again; all others can but have become rarer. The first round takes every other
    pair of a run, which suits short repeats, the later ones the more frequent pair, which suits long ones.
    """
    symbols, next_rule = ids.astype(np.uint32), first_rule
    rules, spans = [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32)
    open_at = np.arange(len(symbols) - 1)
    while len(open_at):
        everywhere, at, number, new = frequent_pairs(symbols, open_at, least, by_count=len(rules) > 1)
        if not len(at):
            break
        known = np.concatenate([np.ones(1, np.uint32), spans])
        spans = np.concatenate([spans, known[np.maximum(new.astype(np.int64) - first_rule + 1, 0)].sum(1, dtype=np.uint32)])
        rules.append(new)
        symbols[at] = next_rule + number
        keep, again = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
        keep[at + 1] = False
        again[everywhere] = True
        # The symbol before a new one may itself be new: then its second half is gone, and its first half is open anyway.
        again[at] = again[np.maximum(at - 1, 0)] = True
        symbols, again = symbols[keep], again[keep]
        open_at = np.flatnonzero(again[:-1])
        next_rule += len(new)
    return symbols, np.concatenate(rules), spans


def lengths(symbols: np.ndarray, spans: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    known = np.concatenate([np.ones(1, np.int64), spans.astype(np.int64)])
    return known[np.maximum(symbols.astype(np.int64) - first_rule + 1, 0)]


def expand(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind a run of symbols; the spans tell where each half of a rule goes."""
    widths = lengths(symbols, spans, first_rule)
    at = np.cumsum(widths) - widths
    ids = np.empty(int(widths.sum()), np.uint32)
    while len(symbols):
        deep = symbols >= first_rule
        ids[at[~deep]] = symbols[~deep]
        left, right = rules[symbols[deep] - first_rule].T
        at = np.concatenate([at[deep], at[deep] + lengths(left, spans, first_rule)])
        symbols = np.concatenate([left, right])
    return ids


def id_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only the symbols that cover them."""
    symbols = np.frombuffer(shard["symbols"], "<u4")
    rules, spans = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), np.frombuffer(shard["spans"], "<u4")
    first_rule = shard["first_rule"]
    ends = np.cumsum(lengths(symbols, spans, first_rule))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules, spans, first_rule)[start - before : stop - before]


def write_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``documents`` (doc_id, text) and store them at ``path`` in ascending doc_id order."""
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    key = documents.schema["doc_id"].dataType.simpleString()
    end = tokens.as_bytes([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        first_rule = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        place, written, key_type = TaskContext.get().partitionId(), 0, None
        parts: list[tuple[object, bytes]] = []
        held = 0

        def shard() -> pa.RecordBatch:
            nonlocal written, held
            ids = np.frombuffer(b"".join(p[1] for p in parts), "<u4")
            symbols, rules, spans = compress(ids, first_rule)
            values = {
                "place": pa.array([place], pa.int64()),
                "start": pa.array([written], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "first_rule": pa.array([first_rule], pa.int64()),
                "keys": pa.array([[p[0] for p in parts]], pa.list_(key_type)),
                "lengths": pa.array([[len(p[1]) // 4 for p in parts]], pa.list_(pa.int64())),
                "symbols": pa.array([symbols.astype("<u4").tobytes()], pa.binary()),
                "rules": pa.array([rules.astype("<u4").tobytes()], pa.binary()),
                "spans": pa.array([spans.astype("<u4").tobytes()], pa.binary()),
            }
            written += len(ids)
            held = 0
            parts.clear()
            return pa.RecordBatch.from_pydict(values)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                parts.append((doc, ids + end))
                held += len(ids) // 4 + 1
                if held >= shard_ids:
                    yield shard()
        if parts:
            yield shard()

    schema = (
        f"place bigint, start bigint, n_ids bigint, first_rule bigint, keys array<{key}>, "
        "lengths array<bigint>, symbols binary, rules binary, spans binary"
    )
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: key, position of their first id in the collection, and ids."""
    shards = spark.read.parquet(path)
    key = shards.schema["keys"].dataType.elementType.simpleString()
    totals = shards.groupBy("place").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("place", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # Stored, the few totals have a known size and are broadcast; the ids stay where they are decoded.
    shards = shards.join(tables.stored(offsets, "token-offsets"), "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                shard = {name: batch.column(name)[at] for name in batch.schema.names}
                symbols, rules, spans = (np.frombuffer(shard[name].as_py(), "<u4") for name in ("symbols", "rules", "spans"))
                ids = expand(symbols, rules.reshape(-1, 2), spans, shard["first_rule"].as_py())
                ends = np.cumsum(np.asarray(shard["lengths"].as_py(), np.int64))
                starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
                raw = ids.astype("<u4").tobytes()
                first = shard["before"].as_py() + shard["start"].as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": shard["keys"].values,
                        "start": pa.array(starts + first, pa.int64()),
                        "ids": pa.array([raw[a * 4 : b * 4] for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    return shards.mapInArrow(run, f"doc_id {key}, start bigint, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id shards and return what the files hold, checksummed."""
    path = store.new_work_dir(spark, "token-grammar")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_shards(tables.read(spark, folder, "documents"), path, tokenizer, end_id=1)
    return read_documents(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
