"""Packing documents into training sequences of a fixed capacity.

Harmonic packing puts a piece of length ``n`` into class ``k = capacity // n``
and fills the bins of a class with exactly ``k`` pieces, so a worker needs to
know nothing about the others: there is no shuffle. Documents may be cut, and
the cuts make the classes tight: whole sequences first, then halves, quarters,
... of the capacity down to ``smallest_cut``, whose classes fill without a gap,
and one short tail, whose class wastes at most one tail per sequence. Bins
still open when a worker ends are poured together into full sequences; the
rest becomes sequences whose lengths are powers of two and need no padding.

Defined results: a null or empty text is a document of its end id alone;
repeated rows are packed each; columns other than the key and text are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables, tokens

WIDTH = 4
PIECES = "doc_id {}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

Piece = tuple[object, int, int, bytes]  # key, first id in its document, ids of the document, ids


def cut(length: int, capacity: int, smallest: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, binary fractions, one tail."""
    sizes = [capacity] * (length // capacity)
    rest, size = length % capacity, capacity // 2
    while size >= smallest:
        if rest >= size:
            sizes.append(size)
            rest -= size
        size //= 2
    return sizes + [rest] * (rest > 0)


class Packer:
    """Bins of one worker; :meth:`add` and :meth:`finish` yield closed sequences."""

    def __init__(self, capacity: int = 2048, smallest_cut: int = 64):
        if capacity & (capacity - 1) or capacity < smallest_cut:
            raise ValueError("capacity must be a power of two and not below smallest_cut")
        self.capacity, self.smallest = capacity, smallest_cut
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, key: object, ids: bytes) -> Iterator[list[Piece]]:
        total, start = len(ids) // WIDTH, 0
        for size in cut(total, self.capacity, self.smallest):
            wanted = self.capacity // size
            self.open[wanted].append((key, start, total, ids[start * WIDTH : (start + size) * WIDTH]))
            start += size
            if len(self.open[wanted]) == wanted:
                yield self.open.pop(wanted)

    def finish(self) -> Iterator[list[Piece]]:
        pieces = [piece for pieces in self.open.values() for piece in pieces][::-1]
        left = sum(len(piece[3]) // WIDTH for piece in pieces)
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                key, start, total, ids = pieces.pop()
                taken = min(room, len(ids) // WIDTH)
                sequence.append((key, start, total, ids[: taken * WIDTH]))
                room -= taken
                if taken * WIDTH < len(ids):
                    pieces.append((key, start + taken, total, ids[taken * WIDTH :]))
            yield sequence
        self.open.clear()


def pack(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, smallest_cut: int = 64
) -> DataFrame:
    """One row per piece: document, place in it, sequence, place there, and the ids."""
    source = documents.select(F.col("doc_id"), F.col("text"))
    schema = PIECES.format(source.schema["doc_id"].dataType.simpleString())
    end = tokens.as_bytes([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(capacity, smallest_cut), tokens.encoder(tokenizer)
        number = TaskContext.get().partitionId() << 33
        types, rows = None, []

        def closed(sequences: Iterator[list[Piece]]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for key, start, total, ids in sequence:
                    length = len(ids) // WIDTH
                    rows.append((key, start, length, total, number, offset, ids))
                    offset += length
                number += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for given in batches:
            types = [given.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for key, ids in zip(given.column(0).to_pylist(), encoder.encode(given.column(1))):
                closed(packer.add(key, ids + end))
                if len(rows) >= 5000:
                    yield batch()
        closed(packer.finish())
        if rows:
            yield batch()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum per piece."""
    return checksummed(tables.read(spark, folder, "documents"))


def checksummed(documents: DataFrame) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(documents, path, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
