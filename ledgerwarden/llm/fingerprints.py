"""Document fingerprints after I-Match, on random subsets of a lexicon.

The lexicon holds the terms found in between ``rarest`` and ``commonest`` of all
different texts, which is a band of inverse document frequency; copies count once,
or the terms of a much copied text would be too common. A document's lexicon
terms are made distinct and sorted; random subsets of the lexicon are
intersected with them and each intersection is hashed. An edit changes only
the subsets whose terms it touches, so the share of equal subset hashes tells
how alike two texts are. Long documents use sparser subsets, of about one term
each, and the next sparser ones as well, to stay comparable when an edit shifts
a document to the neighbouring density.

At most (distinct terms per document / ``rarest``) terms can be that common
however large the corpus, so the lexicon fits a bitmap of half a megabyte that
every task looks terms up in. A term outside the band that shares a slot with one
inside is taken along, in all documents alike.

Built-in Spark functions throughout. Defined results: a null text counts as
empty; a text without lexicon terms gets a hash of the whole text and is like
another only if equal; repeated rows have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwarden.llm import tables
from ledgerwarden.llm.words import words

SLOT_BITS = 22
SUBSETS = 16
CELL = 4
WHOLE_TEXT = "ff"


def _shift(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, bits)


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    return F.array_distinct(F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)))


def lexicon(documents: DataFrame, text: str = "text", rarest: float = 0.001, commonest: float = 0.05) -> DataFrame:
    """One row with ``lexicon``, the bitmap of the slots of all terms within the band."""
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = documents.select(body.alias("text"), F.xxhash64(body).alias("hash"))
    copies = tables.stored(hashed.groupBy("hash").count(), "text-copies")
    total = copies.count()
    # Stored, the repeated hashes have a known size; while they are few, only repeated texts are shuffled.
    repeated = tables.stored(copies.where("count > 1").select("hash"), "repeated-texts")
    first = hashed.join(repeated, "hash", "left_semi").dropDuplicates(["hash"])
    different = hashed.join(repeated, "hash", "left_anti").unionByName(first)
    found = different.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = found.where((F.col("count") >= rarest * total) & (F.col("count") <= max(1.0, commonest * total)))
    slot = F.col("term").bitwiseAND((1 << SLOT_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(term & 63 as int))")
    filled = band.groupBy(_shift(slot, 6).alias("id")).agg(F.bit_or(bit).alias("bits"))
    places = documents.sparkSession.range(1 << (SLOT_BITS - 6)).join(filled, "id", "left")
    pairs = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return tables.stored(places.agg(pairs["bits"].alias("lexicon")), "lexicon")


def with_fingerprint(documents: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of ``text`` in column ``name``."""
    given = documents.columns
    body = F.coalesce(F.col(text), F.lit(""))

    def listed(term: Column) -> Column:
        slot = term.bitwiseAND((1 << SLOT_BITS) - 1)
        return F.getbit(F.get(F.col("lexicon bitmap"), _shift(slot, 6)), term.bitwiseAND(63)) == 1

    def dense(term: Column, level: Column) -> Column:
        """True for one term in 2**level."""
        return F.pmod(_shift(term, 32), F.pow(F.lit(2), level).cast("bigint")) == 0

    def cell(kept: str, number: int) -> Column:
        subset = F.filter(kept, lambda t: _shift(t, 56).bitwiseAND(SUBSETS - 1) == number)
        mark = F.lpad(F.hex(F.xxhash64(subset).bitwiseAND(0xFFFF)), CELL, "0")
        return F.when(F.size(subset) == 0, "0" * CELL).otherwise(mark)

    def cells(kept: str) -> list[Column]:
        return [cell(kept, number) for number in range(SUBSETS)]

    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size("own terms"), F.lit(1)) / SUBSETS))).cast("int")
    return (
        documents.withColumn("lexicon bitmap", lexicon.scalar())
        .withColumn("own terms", F.sort_array(F.filter(terms(body), listed)))
        .drop("lexicon bitmap")
        .withColumn("own level", level)
        .withColumn("some terms", F.filter("own terms", lambda t: dense(t, F.col("own level"))))
        .withColumn("fewer terms", F.filter("some terms", lambda t: dense(t, F.col("own level") + 1)))
        .withColumn(
            name,
            F.when(F.size("own terms") == 0, F.concat(F.lit(WHOLE_TEXT), F.lpad(F.hex(F.xxhash64(body)), 16, "0")))
            .otherwise(F.concat(F.lpad(F.hex("own level"), 2, "0"), *cells("some terms"), *cells("fewer terms"))),
        )
        .select(*[F.col(f"`{column}`") for column in given], name)
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes of two fingerprints, 0 to 1."""
    half = SUBSETS * CELL
    level_a, level_b = F.conv(F.substring(a, 1, 2), 16, 10).cast("int"), F.conv(F.substring(b, 1, 2), 16, 10).cast("int")
    own_a = F.when(level_a < level_b, F.substring(a, 3 + half, half)).when(level_a > level_b, F.substring(a, 3, half))
    own_b = F.when(level_b < level_a, F.substring(b, 3 + half, half)).when(level_b > level_a, F.substring(b, 3, half))
    cut = lambda text: F.regexp_extract_all(text, F.lit(f"(.{{{CELL}}})"), F.lit(1))
    cells_a, cells_b = cut(F.coalesce(own_a, F.substring(a, 3, 2 * half))), cut(F.coalesce(own_b, F.substring(b, 3, 2 * half)))
    empty = "0" * CELL
    same = F.zip_with(cells_a, cells_b, lambda x, y: F.when((x != empty) | (y != empty), x == y))
    told = F.size(F.filter(same, lambda s: s.isNotNull()))
    shared = F.size(F.filter(same, lambda s: F.coalesce(s, F.lit(False))))
    comparable = (F.abs(level_a - level_b) <= 1) & (told > 0)
    return F.when(a == b, 1.0).when(comparable, shared / told).otherwise(0.0)
