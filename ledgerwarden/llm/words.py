"""Column expressions on words: maximal runs without ASCII white space.

Neighbouring elements are brought together with ``zip_with`` on shifted
arrays. A lambda that looked elsewhere in an array would have that array
computed again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null counts as empty."""
    parts = F.split(F.coalesce(text, F.lit("")), BLANKS)
    return F.filter(parts, lambda word: word != "")


def shifted(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def triples(words: Column) -> Column:
    """64-bit hashes of the three-word windows, in order; empty for shorter texts."""
    pairs = F.zip_with(words, shifted(words, 1), lambda a, b: F.xxhash64(a, b))
    hashes = F.zip_with(pairs, shifted(words, 2), lambda pair, c: F.xxhash64(pair, c))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def words_in_repeated_triples(triples: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""
    placed = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(placed, shifted(placed, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.flatten(F.filter(twins, lambda twin: twin.isNotNull()))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2))))
    repeats = F.size(F.array_distinct(triples)) < F.size(triples)
    return F.when(repeats, F.size(covered)).otherwise(0).cast("bigint")
