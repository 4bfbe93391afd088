"""Aligned tokens against a comparison of every token of one tokenizer with every token of the other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from ledgerwarden.llm import token_alignment


def test_galloping_matches_a_plain_search():
    chance = random.Random(2)
    for _ in range(300):
        size = chance.randint(1, 60)
        a, b = (np.array(sorted({*chance.sample(range(1, size), chance.randint(0, size - 1)), size}), np.int64) for _ in "ab")
        counts, closes = token_alignment.overlaps(a, b)
        starts = [[0, *ends[:-1].tolist()] for ends in (a, b)]
        plain = [sum(bs < ae and as_ < be for bs, be in zip(starts[1], b)) for as_, ae in zip(starts[0], a)]
        assert counts.tolist() == plain and closes.tolist() == [end in set(b.tolist()) for end in a]


def plain_alignment(texts, folder):
    """The same digest by comparing all pairs of tokens of a text."""
    a_path, b_path = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    (tokenizer, a_bytes), (model, b_bytes) = token_alignment.byte_level(a_path), token_alignment.pieces(b_path)
    found, documents = [], Counter()
    for text in texts:
        whole, sides = f" {text}".encode(), []
        for ids, own in ((tokenizer.encode(f" {text}", add_special_tokens=False).ids, a_bytes), (model.encode(text or ""), b_bytes)):
            spans, at = [], 0
            for number in ids:
                spans.append((number, at, at + len(own[number])))
                at += len(own[number])
            sides.append(spans if text and b"".join(own[i] for i in ids) == whole else None)
        if None in sides:
            found.append(None)
            continue
        links = [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
        common = sorted({x[2] for x in sides[0]} & {y[2] for y in sides[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in sides)
            for start, stop in zip([0, *common], common)
        ]
        documents.update(set(links))
        found.append((len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    for own in found:
        if own is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, n_groups, links, digest = own
            best = sum(documents[link] == highest[link[0]] for link in links)
            yield n_a, n_b, n_groups, len(links), best, sum(documents[link] for link in links), digest


def test_alignments_match_a_comparison_of_all_tokens(spark, make, odd_texts, tokenizers_dir, tmp_path, monkeypatch):
    # Made-up texts with special strings, the mark of a space, split characters and repeated rows.
    texts = [*odd_texts, "an <|endoftext|> <s> <0x0A> <unk>", "a▁b", "ﬁne ½ � 𝄞𝄞", "the cat  sat\n\n\ton the mat's", "the cat", "the cat", "end ", "a  b \n c"]
    chance = random.Random(4)
    texts += ["".join(chance.choices("ab é\n<Ω日1", k=200)) for _ in range(20)]
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 40)  # so both ways of looking up counts are taken
    make(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_alignment.document_alignments(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in rows] == list(plain_alignment(texts, tokenizers_dir))


def test_table_without_rows(spark, make, tmp_path):
    make([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignments(spark, str(tmp_path)).count() == 0
