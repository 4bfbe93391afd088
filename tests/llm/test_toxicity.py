"""Toxicity scores: exact neighbours, held-out accuracy and odd rows. All words and labels are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerwarden.llm import toxicity

LABELS = "doc_id bigint, toxic int, quality int"


def test_neighbours_are_those_of_a_plain_comparison():
    chance = random.Random(5)
    rarity = np.array([chance.uniform(1, 6) for _ in range(40)])

    def made():
        terms = chance.sample(range(40), chance.randint(1, 12))
        return terms, [chance.randint(1, 9) for _ in terms]

    examples = [made() for _ in range(700)]
    index = toxicity.Index(rarity, examples)

    def unit(terms, times):
        weights = {t: (1 + math.log(n)) * rarity[t] for t, n in zip(terms, times)}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    units = [unit(*example) for example in examples]
    for asked in [made() for _ in range(60)] + examples[:5]:
        own = unit(*asked)
        cosines = sorted((sum(w * other.get(t, 0) for t, w in own.items()) for other in units), reverse=True)
        places, found = index.nearest(*asked, 15)
        assert np.allclose(found, [c for c in cosines[:15] if c > 0])
        assert np.allclose(found, [sum(w * units[i].get(t, 0) for t, w in own.items()) for i in places])


@pytest.fixture(scope="module")
def scored(spark, make):
    chance = random.Random(3)
    plain = ["".join(chance.choices("abcdefg", k=6)) for _ in range(300)]
    rude = ["zorkish", "zorked", "vumpf"]
    texts = [" ".join(chance.sample(plain, 40) + (chance.choices(rude, k=3) if i % 4 == 0 else [])) for i in range(400)]
    texts += [None, "", "zorkable words", "12 !", "q" * 3_000_000, "vumpf " * 300_000]
    documents = make(texts)
    rows = [(i, int(i % 4 == 0), 1) for i in range(300)] + [(None, 1, 1), (1, None, 1), (3, 0, 1)]
    sample = toxicity.labelled_sample(spark.createDataFrame(rows, LABELS), max_labelled=150)
    telling = toxicity.lexicon(documents, sample)
    vectors = toxicity.vectors(documents, telling)
    model = toxicity.fit(vectors, sample, len(telling))
    return {row.doc_id: row for row in toxicity.score(vectors, model).collect()}


def test_held_out_texts_are_told_apart(scored):
    assert all((scored[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert all(e.toxic == 1 and e.doc_id % 4 == 0 for e in scored[300].evidence) and len(scored[300].evidence) == 15


def test_odd_texts_have_a_defined_score(scored):
    low = {scored[i].score for i in (400, 401, 403, 404)}
    assert len(low) == 1 and low.pop() < 0.1
    assert scored[402].score > 0.5 and scored[405].score > 0.5
    assert not scored[400].evidence


def test_tables_without_rows_or_labels(spark, make):
    nothing = toxicity.labelled_sample(spark.createDataFrame([], LABELS))
    for documents in (make([]), make(["some text", None])):
        telling = toxicity.lexicon(documents, nothing)
        vectors = toxicity.vectors(documents, telling)
        rows = toxicity.score(vectors, toxicity.fit(vectors, nothing, len(telling))).collect()
        assert telling == [] and len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
