"""Pairs of near fingerprints and the components they form, against plain loops."""

from __future__ import annotations

import random

import pytest

from ledgerwarden.llm.components import components
from ledgerwarden.llm.simhash import drop_near_copies, near_pairs


def near_fingerprints() -> list[int]:
    """Made-up fingerprints: random ones, each with neighbours up to five flipped bits away, sign bit included."""
    draw, found = random.Random(7), {0, -1, 1 << 62}
    for _ in range(60):
        value = draw.getrandbits(64)
        for bits in (0, 1, 2, 3, 4, 5):
            near = value
            for place in draw.sample(range(64), bits):
                near ^= 1 << place
            found.add(near - (1 << 64) if near >> 63 else near)
    return sorted(found)


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_pairs_equal_a_comparison_of_all(spark, max_bits):
    values = near_fingerprints()
    table = spark.createDataFrame([(v,) for v in values + values[:9]], "fingerprint bigint")
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = [tuple(row) for row in near_pairs(table, max_bits).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_the_index_of_a_large_collection_is_not_broadcast(spark):
    joined = near_pairs(spark.range(3000).selectExpr("xxhash64(id) AS fingerprint"))
    text = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_tables_as_long_as_the_collection_are_not_broadcast(spark):
    documents = spark.range(20).selectExpr("id AS doc_id", "concat('a few words of text ', id) AS text")
    text = drop_near_copies(documents)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_components_of_a_hub_a_chain_and_a_ring(spark):
    hub = [(500, n) for n in range(501, 900)]
    chain = [(n + 1, n) for n in range(1000, 1040)]
    ring = [(2000 + n, 2000 + (n + 1) % 9) for n in range(9)]
    found = components(spark.createDataFrame(hub + chain + ring + [(3, 3)], "a bigint, b bigint")).collect()
    expected = {n: 500 for n in range(500, 900)} | {n: 1000 for n in range(1000, 1041)} | {2000 + n: 2000 for n in range(9)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
