"""WARC archives of web pages, and an audit that finds damage in a replica.

Pages are written as WARC records in gzip files of at most ``records_per_file``
records. For the audit every record is hashed, and the hashes are combined over
ordered ranges of records, then over ranges of files, into a Merkle tree.
Replicas whose roots are equal are equal. Otherwise only the ranges whose
hashes differ are compared further down, which ends at the damaged records.
Records are numbered within their file, so one that changes its length moves no other
to another range. After a lost or added record all later ranges of the file differ; their
records are told apart by their ids, so only that one is reported.

Defined results: null urls and bodies are written as empty; a file cut short or
unreadable from some point on has its later records reported as missing;
an archive without records has no root and equals another such archive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables

GAP = "\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")
FILE_NUMBER = r"part-(\d+)-.*-c(\d+)\."
RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: ([^\r\n]*)\r\n")
#: Bits of the record's number dropped at each level within a file, from its records to the whole file.
RECORD_BITS = (0, 5, 9, 62)
#: Bits of the file number dropped at each level above.
FILE_BITS = (10, 20, 62)


def write_archive(pages: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files, in the order of their rows."""
    body = F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(GAP),
    )
    records = pages.select(F.concat(head, body).alias("value"))
    writer = records.write.option("lineSep", GAP).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def unpacked(raw: bytes) -> bytes:
    """What can be read of a gzip file, up to its end or the first damage."""
    stream, whole = zlib.decompressobj(31), []
    for start in range(0, len(raw), 1 << 16):
        try:
            whole.append(stream.decompress(raw[start : start + (1 << 16)]))
        except zlib.error:
            break
    return b"".join(whole)


def records(archive: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Id, offset, length and SHA-256 of each record of an unpacked file; a repeated id is counted up."""
    start, seen = 0, Counter()
    while start < len(archive):
        head = archive.find(GAP.encode(), start)
        length = LENGTH.search(archive, start, head + 2) if head >= 0 else None
        own = RECORD_ID.search(archive, start, head + 2) if head >= 0 else None
        stop = head + len(GAP) + int(length[1]) + len(GAP) if length else len(archive)
        if stop < len(archive) and not archive.startswith(b"WARC/", stop):  # a damaged header: go on at the next record
            following = archive.find(GAP.encode() + b"WARC/", start)
            stop = following + len(GAP) if following >= 0 else len(archive)
        stop = min(stop, len(archive))
        name = own[1].decode("utf-8", "replace") if own else ""
        seen[name] += 1
        yield f"{name} {seen[name]}", start, stop - start, hashlib.sha256(archive[start:stop]).hexdigest()
        start = stop


def file_nodes(file: int, archive: bytes) -> Iterator[tuple]:
    """The nodes within one file: its records, ranges of their numbers, and the whole file."""
    own = list(records(archive))
    yield from ((0, file, number, *record) for number, record in enumerate(own))
    nodes = [(number, start, length, digest) for number, (_, start, length, digest) in enumerate(own)]
    for level, bits in enumerate(RECORD_BITS[1:], 1):
        ranges: dict[int, list[tuple[int, int, int, str]]] = {}
        for node in nodes:
            ranges.setdefault(node[0] >> (bits - RECORD_BITS[level - 1]), []).append(node)
        nodes = [
            (place, part[0][1], sum(n[2] for n in part), hashlib.sha256("".join(n[3] for n in part).encode()).hexdigest())
            for place, part in ranges.items()
        ]
        yield from ((level, file, place, None, start, length, digest) for place, start, length, digest in nodes)


def merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    """All nodes of an archive's tree: level, file, range of records (or record number and id), offset, length, hash."""
    names = ["level", "file", "range", "record", "start", "length", "hash"]

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, content in zip(frame["file"], frame["content"]):
                yield pd.DataFrame(list(file_nodes(number, unpacked(content))), columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    part, piece = (F.regexp_extract("path", FILE_NUMBER, i).cast("bigint") for i in (1, 2))
    schema = "level int, file bigint, range bigint, record string, start bigint, length bigint, hash string"
    own = tables.stored(files.select((part * 1024 + piece).alias("file"), "content").mapInPandas(hashes, schema), "fixity")
    level, nodes = own.where(F.col("level") == len(RECORD_BITS) - 1), own
    for number, bits in enumerate(FILE_BITS, len(RECORD_BITS)):
        ordered = F.sort_array(F.collect_list(F.struct("file", "hash")))
        level = (
            level.groupBy(F.shiftright("file", bits).alias("up"))
            .agg(F.sum("length").alias("length"), F.sha2(F.array_join(ordered["hash"], ""), 256).alias("hash"))
            .select(F.lit(number).alias("level"), F.col("up").alias("file"), F.lit(0).cast("bigint").alias("range"), "length", "hash")
        )
        nodes = nodes.unionByName(level, allowMissingColumns=True)
    return tables.stored(nodes, "fixity")


def differing_ranges(original: DataFrame, replica: DataFrame) -> DataFrame | None:
    """``up_file, up_range``: the smallest ranges of records that differ between two trees; None if the roots agree."""
    above, bits = None, [*RECORD_BITS, *([RECORD_BITS[-1]] * len(FILE_BITS))]
    for level in range(len(bits) - 1, 0, -1):
        sides = []
        for side, tree in (("expected", original), ("actual", replica)):
            nodes = tree.where(F.col("level") == level)
            if above is not None:
                nodes = nodes.join(above, _within(level, bits), "left_semi")
            sides.append(nodes.select("file", "range", F.col("hash").alias(side)))
        differing = sides[0].join(sides[1], ["file", "range"], "full").where(~F.col("expected").eqNullSafe(F.col("actual")))
        above = tables.stored(differing.select(F.col("file").alias("up_file"), F.col("range").alias("up_range")), "fixity-level")
        if above.isEmpty():
            return None
    return above


def _within(level: int, bits: list[int]) -> Column:
    """Whether a node of ``level`` lies below one of the next level up."""
    files = [*([0] * len(RECORD_BITS)), *FILE_BITS]
    file = F.shiftright("file", files[level + 1] - files[level])
    return (file == F.col("up_file")) & (F.shiftright("range", bits[level + 1] - bits[level]) == F.col("up_range"))


def damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two trees: file, offset, length, status and both hashes.

    A record is matched by its id, or by its number where an id is damaged itself.
    """
    above = differing_ranges(original, replica)
    sides = []
    for side, tree in (("expected", original), ("actual", replica)):
        nodes = tree.where("level = 0")
        nodes = nodes.where(F.lit(False)) if above is None else nodes.join(above, _within(0, list(RECORD_BITS)), "left_semi")
        sides.append(nodes.select("file", "record", F.struct("range", "start", "length", "hash").alias(side)))
    found = tables.stored(sides[0].join(sides[1], ["file", "record"], "full").where("not (expected.hash <=> actual.hash)"), "fixity-records")
    alone = [
        found.where(f"{other} is null").select("file", F.col(f"{side}.range").alias("number"), side)
        for side, other in (("expected", "actual"), ("actual", "expected"))
    ]
    both = found.where("expected is not null and actual is not null").select("file", "expected", "actual")
    pairs = both.unionByName(alone[0].join(alone[1], ["file", "number"], "full").select("file", "expected", "actual"))
    given = lambda name: F.coalesce(f"expected.{name}", f"actual.{name}")
    status = F.when(F.col("actual").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return pairs.select(
        "file",
        given("start").alias("offset"),
        given("length").alias("length"),
        status.alias("status"),
        F.col("expected.hash").alias("expected_sha256"),
        F.col("actual.hash").alias("actual_sha256"),
    )
