"""Shards of equal size that keep linked documents together.

Balanced label propagation: linked documents start spread over the shards.
In each round every document looks at where those linked to it lie and wants to
move to the shard with most of them. Moves are granted within quotas: as many
from one shard to another as go the opposite way, and beyond that what the
target has room for. So no shard ever exceeds its size. Groups that are still cut
when no move is left, because the shard they want is full, are then placed whole,
the largest first, where there is room. Documents without links fill the shards
up, and the row counts differ by one at most.

Documents are linked when their texts are equal. Links are never listed:
a group is counted per shard, at most one row for each, which also keeps a
group that holds a third of all documents cheap. Such a group fills whole
shards one after the other. Only shard totals come to the driver.

Built-in Spark functions throughout. Defined results: a null text has size 1 and
is linked to other null or empty texts; repeated rows are separate documents; extra
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwarden.llm import tables

BLOCK_ROWS = 20_000
MAX_ROUNDS = 20


def numbered(rows: DataFrame, total: int, *by: str) -> DataFrame:
    """``rows`` with ``n``, gapless from 0 within ``by``; needs a unique column ``row``.

    Rows are numbered in blocks, and each block starts where the counts of
    those before it end, so no task sorts a whole group.
    """
    blocks = total // BLOCK_ROWS + 1
    placed = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    keys = [*by, "block"]
    before = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*keys).agg(F.count("*").alias("size"))
    starts = counts.select(*keys, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("row")) - 1
    return placed.withColumn("own", own).join(starts, keys).withColumn("n", F.col("own") + F.col("first")).drop("own", "first", "block")


def quotas(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wished moves between two shards are granted."""
    room, granted = list(room), {}
    for (source, target), wished in sorted(wishes.items()):
        swapped = min(wished, wishes.get((target, source), 0))
        extra = min(wished - swapped, room[target])
        room[target] -= extra
        granted[source, target] = swapped + extra
    return granted


def propagate(linked: DataFrame, sizes: list[int]) -> DataFrame:
    """Moves the linked documents (row, text key, shard) until no wish is granted."""
    for _ in range(MAX_ROUNDS):
        loads = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        room = [size - loads.get(shard, 0) for shard, size in enumerate(sizes)]
        chunks = linked.groupBy("group", "shard").agg(F.count("*").alias("size"))
        weight = F.struct("size", F.xxhash64("group", "shard").alias("tie"), "shard")
        # Shards that are full of this group already are no aim for the rest of it.
        full = F.array(*[F.lit(shard) for shard, free in enumerate(room) if free <= 0]).cast("array<int>")
        largest = Window.partitionBy("group")
        best = F.max(weight).over(largest)
        open_best = F.max(F.when(~F.array_contains(full, F.col("shard")), weight)).over(largest)
        wishes = (
            chunks.withColumn("own", weight)
            .withColumn("best", best)
            .withColumn("aim", F.when(F.array_contains(full, F.col("best.shard")) & (F.col("best.size") > min(sizes) // 2), open_best).otherwise(F.col("best")))
            .where("own < aim")
            .select("group", "shard", F.col("aim.shard").alias("target"), "size")
        )
        wishes = tables.stored(wishes, "shard-wishes")
        flows = wishes.groupBy("shard", "target").agg(F.sum("size").alias("size")).collect()
        granted = quotas({(r["shard"], r["target"]): r["size"] for r in flows}, room)
        if not any(granted.values()):
            break
        limits = F.create_map(*[F.lit(x) for (a, b), n in granted.items() for x in (a * len(sizes) + b, n)])
        asked = linked.join(wishes.drop("size"), ["group", "shard"], "left")
        movers = numbered(asked.where("target is not null"), sum(loads.values()), "shard", "target")
        moves = F.col("n") < F.element_at(limits, F.col("shard") * len(sizes) + F.col("target"))
        moved = movers.select("row", "group", F.when(moves, F.col("target")).otherwise(F.col("shard")).alias("shard"))
        linked = tables.stored(moved.unionByName(asked.where("target is null").select("row", "group", "shard")), "shards")
    return linked


def berths(groups: dict[int, int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Places for whole groups, given how many there are of each size: size, first and last number, shard."""
    room, found = list(room), []
    for size, count in sorted(groups.items(), reverse=True):
        first = 0
        for shard in sorted(range(len(room)), key=lambda shard: -room[shard]):
            fitting = min(count - first, room[shard] // size)
            if fitting > 0:
                found.append((size, first, first + fitting - 1, shard))
                room[shard] -= fitting * size
                first += fitting
    return found


def settle(linked: DataFrame, sizes: list[int]) -> DataFrame:
    """Places cut groups whole that a shard can hold; rows of a group that fits nowhere are left out."""
    chunks = linked.groupBy("group", "shard").agg(F.count("*").alias("rows"), F.min("row").alias("row"))
    groups = chunks.groupBy("group").agg(F.count("*").alias("parts"), F.sum("rows").alias("rows"), F.min("row").alias("row"))
    cut = tables.stored(groups.where((F.col("parts") > 1) & (F.col("rows") <= min(sizes))).drop("parts"), "cut-groups")
    counts = {r["rows"]: r["count"] for r in cut.groupBy("rows").count().collect()}
    if not counts:
        return linked
    whole = linked.join(cut, "group", "left_anti").select("row", "group", "shard")
    loads = {r["shard"]: r["count"] for r in whole.groupBy("shard").count().collect()}
    places = berths(counts, [size - loads.get(shard, 0) for shard, size in enumerate(sizes)])
    berth = linked.sparkSession.createDataFrame(places, "rows bigint, first bigint, last bigint, shard int")
    placed = numbered(cut, sum(counts.values()), "rows").join(F.broadcast(berth), "rows").where("n between first and last")
    moved = linked.select("row", "group").join(placed.select("group", "shard"), "group")
    return tables.stored(whole.unionByName(moved), "shards")


def assign(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document."""
    body = F.coalesce("text", F.lit(""))
    own = tables.stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.octet_length(body) + 1).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("hash"),
        ),
        "shard-input",
    )
    total = own.count()
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    group = F.struct("hash", "size", "text_crc32")
    several = own.groupBy(group.alias("group")).count().where("count > 1").drop("count")
    linked = own.select("row", group.alias("group")).join(several, "group")
    spread = numbered(linked, total).select("row", "group", (F.col("n") % shards).cast("int").alias("shard"))
    linked = settle(propagate(tables.stored(spread, "shards"), sizes), sizes)

    loads = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    ends, filled = [], 0
    for shard, size in enumerate(sizes):
        filled += size - loads.get(shard, 0)
        ends.append(filled)
    single = numbered(own.select("row").join(linked.select("row"), "row", "left_anti"), total)
    filling = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("n")))
    placed = linked.select("row", "shard").unionByName(single.select("row", filling.cast("int").alias("shard")))
    return numbered(own.join(tables.stored(placed, "shards"), "row"), total, "shard").select(
        "doc_id", "size", "text_crc32", "shard", F.col("n").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return assign(tables.read(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
