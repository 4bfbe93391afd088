"""Token ids, packing, stored shards and tree encoding against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from ledgerwarden.llm import packing, token_grammar, tokens, tree_encoding

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("file", FILES)
def test_words_encoded_once_give_the_ids_of_whole_texts(tokenizers_dir, odd_texts, file):
    encoder = tokens.Encoder(os.path.join(tokenizers_dir, file), max_words=5)
    texts = [text or "" for text in odd_texts]
    assert list(encoder.encode(texts)) == encoder.whole(texts)


@pytest.mark.parametrize("file", FILES)
def test_borders_of_words_signs_and_blanks_do_not_change_ids(tokenizers_dir, file):
    encoder, chance = tokens.Encoder(os.path.join(tokenizers_dir, file), max_words=50), random.Random(5)
    parts = ["It", "'", "'s", "re", "é", "É", "\u0301", "×", "÷", "»", "日", "1", "²", "!", ".", " ", " ", "  ", "\n", "\r", "\t"]
    parts += ["\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "Ω", "ß", "<|endoftext|>", "<|", "_"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(12))) for _ in range(3000)]
    assert list(encoder.encode(texts)) == encoder.whole(texts)


@pytest.mark.parametrize("file", FILES)
def test_pieces_that_repeat_in_many_texts_are_encoded_once(tokenizers_dir, file, monkeypatch):
    encoder, given = tokens.Encoder(os.path.join(tokenizers_dir, file)), []
    whole = encoder.whole
    texts = [f"It's 7.\nThe end{'!' * (i % 3)}" for i in range(500)]
    monkeypatch.setattr(encoder, "whole", lambda some: given.extend(some) or whole(some))
    assert list(encoder.encode(texts)) == whole(texts)
    assert len(given) < 20


def test_packed_pieces_hold_every_id_once(make, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, FILES[0])
    rows = packing.pack(make(odd_texts), path, end_id=1, capacity=256).collect()
    whole = tokens.encoder(path).whole([text or "" for text in odd_texts])
    for doc, pieces in groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        assert b"".join(bytes(p.ids) for p in pieces) == whole[doc] + tokens.as_bytes([1])
    for _, pieces in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= 256


def test_shards_give_back_all_documents_in_order(spark, make, tokenizers_dir, odd_texts, tmp_path):
    path = os.path.join(tokenizers_dir, FILES[1])
    token_grammar.write_shards(make(odd_texts), f"{tmp_path}/s", path, end_id=1, shard_ids=300)
    rows = sorted(token_grammar.read_documents(spark, f"{tmp_path}/s").collect())
    whole = tokens.encoder(path).whole([text or "" for text in odd_texts])
    place = 0
    for row, ids in zip(rows, whole, strict=True):
        assert (row.start, bytes(row.ids)) == (place, ids + tokens.as_bytes([1]))
        place += len(row.ids) // 4


def test_any_range_of_a_shard_is_decoded_alone():
    ids = (np.random.default_rng(1).zipf(1.5, 20000) % 40).astype(np.uint32)
    symbols, rules, spans = token_grammar.compress(ids, 40)
    assert len(symbols) < len(ids) / 2
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "spans": spans.tobytes(), "first_rule": 40}
    for start, stop in [(0, 1), (7, 4000), (19000, 20000)]:
        assert np.array_equal(token_grammar.id_range(shard, start, stop), ids[start:stop])


def test_joined_leaves_equal_the_text_encoded_whole(tokenizers_dir):
    path, chance = os.path.join(tokenizers_dir, FILES[0]), random.Random(3)
    encoder = tokens.encoder(path)
    for _ in range(300):
        parts = chance.sample(["a", "the", "é", "日", "  ", "\n", "'s", "!", "12", "<|endoftext|>"], 4)
        text = "".join(chance.choices(parts, k=200))
        leaves = [text[i : i + 31] for i in range(0, len(text), 31)]
        assert tree_encoding.join_leaves(leaves, encoder.whole(leaves), path) == encoder.whole([text])[0]


def test_long_texts_are_encoded_and_decoded_exactly(make, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, FILES[0])
    rows = tree_encoding.decode(tree_encoding.encode(make(odd_texts), path, leaf_chars=1000), path).collect()
    whole = tokens.encoder(path).whole([text or "" for text in odd_texts])
    assert {r.doc_id: (bytes(r.ids), r.text) for r in rows} == {i: (whole[i], t or "") for i, t in enumerate(odd_texts)}


def test_long_repeats_are_folded_until_no_pair_is_frequent():
    chance = np.random.default_rng(1)
    ids = np.concatenate([np.tile(chance.integers(0, 5000, 3000), 40), chance.integers(0, 300, 200_000)]).astype(np.uint32)
    symbols, rules, spans = token_grammar.compress(ids, 5000)
    assert (token_grammar.expand(symbols, rules, spans, 5000) == ids).all()
    assert spans.max() > 256
    assert max(Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist())).values()) < 12
