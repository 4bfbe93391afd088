"""Byte-pair encoding of long texts by concatenating encoded halves.

A long text is halved down to leaves, and the leaves are encoded in parallel on
the whole cluster. Going back up, the ids around each join are encoded again
in a window of text that doubles until its first and last ids agree with those
of both sides. Valid pairs of neighbouring ids make a valid encoding, so the
ids equal those of the text encoded in one piece. Short texts are one leaf.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows are encoded each; columns other than the key and text are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables, tokens

LEAF_CHARS = 1 << 14


@lru_cache(maxsize=2)
def id_widths(path: str) -> np.ndarray:
    """Bytes of text behind each id; byte-level vocabularies write a byte as one character."""
    tokenizer = tokens.load(path)
    widths = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    for text, number in tokenizer.get_vocab(with_added_tokens=True).items():
        widths[number] = len(text)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        widths[number] = len(token.content.encode())
    return widths


def join(left: np.ndarray, right: np.ndarray, text: bytes, path: str, width: int = 16) -> np.ndarray:
    """The ids of ``text`` from those of its two halves."""
    widths, encoder = id_widths(path), tokens.encoder(path)
    middle = int(widths[left].sum())
    while True:
        before, after = left[max(0, len(left) - width) :], right[:width]
        start, stop = middle - int(widths[before].sum()), middle + int(widths[after].sum())
        try:
            window = text[start:stop].decode()
        except UnicodeDecodeError:  # an id may end within a character
            width += 1
            continue
        ids = np.frombuffer(encoder.whole([window])[0], "<u4")
        same = width // 4
        left_agrees = start == 0 or np.array_equal(ids[:same], before[:same])
        right_agrees = stop == len(text) or np.array_equal(ids[-same:], after[-same:])
        if left_agrees and right_agrees:
            return np.concatenate([left[: len(left) - len(before)], ids, right[len(after) :]])
        width *= 2


def join_leaves(texts: list[str], ids: list[bytes], path: str) -> bytes:
    """The ids of a whole text from its encoded leaves, joined pairwise as a tree."""
    nodes = [(text.encode(), np.frombuffer(own, "<u4")) for text, own in zip(texts, ids)]
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        nodes = [
            p[0] if len(p) == 1 else (p[0][0] + p[1][0], join(p[0][1], p[1][1], p[0][0] + p[1][0], path)) for p in pairs
        ]
    return nodes[0][1].astype("<u4").tobytes()


def decoded(ids: pa.Array, path: str) -> pa.Array:
    """The texts that runs of ids stand for."""
    numbers = [np.frombuffer(own.as_buffer(), "<u4").tolist() for own in ids]
    return pa.array(tokens.load(path).decode_batch(numbers, skip_special_tokens=False), pa.string())


def encode(documents: DataFrame, path: str, leaf_chars: int = LEAF_CHARS, with_text: bool = False) -> DataFrame:
    """``doc_id`` and the ``ids`` of each whole text; ``with_text`` adds the ``text`` decoded from them."""
    given = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = given.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > leaf_chars

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "text"):
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["ids"] = pa.array(list(tokens.encoder(path).encode(columns["text"])), pa.binary())
            if "leaf" not in columns:
                del columns["text"]
                if with_text:
                    columns["text"] = decoded(columns["ids"], path)
            yield pa.RecordBatch.from_pydict(columns)

    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"]):
                cuts = range(0, len(text), leaf_chars)
                yield pd.DataFrame({"row": row, "leaf": range(len(cuts)), "text": [text[i : i + leaf_chars] for i in cuts]})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("leaf")
        return pd.DataFrame({"row": frame["row"].iloc[:1], "ids": [join_leaves(list(frame["text"]), list(frame["ids"]), path)]})

    short = given.where(~is_long).mapInArrow(encoded, f"doc_id {key}, ids binary" + ", text string" * with_text)
    long = tables.stored(given.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    pieces = long.select("row", "text").mapInPandas(leaves, "row bigint, leaf bigint, text string")
    trees = (
        pieces.repartition("row", "leaf")
        .mapInArrow(encoded, "row bigint, leaf bigint, text string, ids binary")
        .groupBy("row")
        .applyInPandas(joined, "row bigint, ids binary")
    )
    whole = long.select("row", "doc_id").join(trees, "row").select("doc_id", "ids")
    return short.unionByName(decode(whole, path) if with_text else whole)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``text`` its ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.slices(batches, "ids"):
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded(batch.column("ids"), path)], [*batch.schema.names, "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids binary, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and decoded text of every document, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode(tables.read(spark, folder, "documents"), path, with_text=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
