"""Fingerprints, near copies, languages, quality rules, shards, chats and archives on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from ledgerwarden.llm import (
    chat_examples,
    components,
    fingerprints,
    language_mixture,
    line_quality,
    sharding,
    simhash,
    warc_fixity,
)


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Made-up words, the same for the same seed."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 5))) for _ in range(words))


def test_near_copies_match_all_pairs(make, odd_texts):
    base = prose(1, 400)
    texts = [*odd_texts, base, base + " one", base.replace(" ", "  ", 5), prose(2, 400), prose(3, 2)]

    def fingerprint(text: str) -> int:
        words = text.encode().lower().split()
        found = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in found) > len(found))

    own = [fingerprint(text or "") for text in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min(roots[j] for j in range(len(own)) if (own[i] ^ own[j]).bit_count() <= 3) for i in range(len(own))]
    rows = simhash.near_copies(make(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(enumerate(zip(own, roots)))
    kept = simhash.drop_near_copies(make(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots)) and kept.columns == make([]).columns


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.components(links).collect()} == {0}


def test_quality_statistics_match_a_plain_count(make, odd_texts):
    texts = [*odd_texts, "a b c d a b c\n\na b\na b", "# $ | x"]
    rows = line_quality.measure(make(texts)).collect()
    for row in rows:
        text = texts[row.key] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        counts = Counter(triples)
        covered = {i + k for i, triple in enumerate(triples) if counts[triple] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )


def test_common_lines_go_and_copies_stay(make):
    footer = "All rights of this made up page are reserved"
    shared = [f"{prose(i, 80)}\n{footer}" for i in range(15)]
    copies = [prose(99, 80) + "\n" + prose(98, 10)] * 30
    hollow = ["\n".join([footer] * 1 + [prose(7, 1)]) + "\n" + "\n".join(f"{footer} {i % 2}" for i in range(9))]
    cleaned = line_quality.clean(make([*shared, *copies, *hollow])).collect()
    assert len(cleaned) == 45
    assert not any(footer in row.text for row in cleaned if row.doc_id < 15)
    assert all(row.text == copies[0] for row in cleaned if row.doc_id >= 15)


def test_pages_that_are_mostly_footer_are_rejected(make):
    # Made-up pages of one host: 85 % of each is the same footer, the rest is its own.
    footer = "\n".join(prose(1000 + i, 17) for i in range(12))
    pages = [f"{prose(i, 36)}\n{footer}" for i in range(30)]
    # Near copies of one text, each with one word of its own, keep their lines.
    body = [prose(2000 + i, 20) for i in range(12)]
    near = ["\n".join([*body[:6], f"{prose(3000 + i, 1)}{i} {body[6]}", *body[7:]]) for i in range(30)]
    cleaned = line_quality.clean(make([*pages, *near])).collect()
    assert {row.doc_id: row.text for row in cleaned} == {30 + i: text for i, text in enumerate(near)}


def test_languages_of_held_out_and_mixed_texts(spark):
    alphabets = {"aa": "abcdef", "bb": "mnopqr"}
    rows = [(prose(i, 60, alphabet), lang) for i in range(40) for lang, alphabet in alphabets.items()]
    model = language_mixture.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = prose(500, 90, "abcdef") + " " + prose(501, 30, "mnopqr")
    asked = spark.createDataFrame([(prose(600, 50, "mnopqr"),), (mixed,), (None,), ("12 ½² Ⅷ!",)], "text string")
    one, two, *none = [row.languages for row in language_mixture.detect(asked, model).collect()]
    assert [x.lang for x in one] == ["bb"] and none == [[], []]
    assert [x.lang for x in two] == ["aa", "bb"] and abs(two[0].share - 0.75) < 0.1


def test_fingerprints_tell_edits_from_other_texts(make, odd_texts):
    base = prose(1, 300)
    documents = make([base, base, base + " " + prose(5, 150), prose(2, 300), *odd_texts])
    found = fingerprints.with_fingerprint(documents, fingerprints.lexicon(documents, commonest=1.0))
    pairs = found.alias("a").where("doc_id = 0").join(found.alias("b").where("doc_id < 4"))
    near = {r[0]: r[1] for r in pairs.select("b.doc_id", fingerprints.likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))).collect()}
    assert near[0] == near[1] == 1.0 and 0.3 < near[2] < 1.0 and near[3] < 0.1
    assert found.count() == len(odd_texts) + 4


def test_a_text_that_makes_up_a_third_keeps_its_terms(make):
    base = prose(1, 300)
    documents = make([base] * 20 + [prose(i, 300) for i in range(2, 42)])
    edited = make([base, " ".join([*base.split()[:225], *prose(2, 75).split()])])
    found = fingerprints.with_fingerprint(edited, fingerprints.lexicon(documents)).orderBy("doc_id").collect()
    assert not any(row.fingerprint.startswith(fingerprints.WHOLE_TEXT) for row in found)
    pair = edited.sparkSession.createDataFrame([(found[0].fingerprint, found[1].fingerprint)], "a string, b string")
    assert pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] > 0.3


def test_one_document_is_kept_of_each_text_under_null_and_equal_ids(make):
    texts = [prose(i, 60) for i in range(6)]
    documents = make([*texts, texts[0], texts[5]]).withColumn("doc_id", F.when(F.col("doc_id") % 6 > 2, 7))
    assert sorted(row.text for row in simhash.drop_near_copies(documents).collect()) == sorted(texts)


def test_pairs_stay_whole_beside_a_group_of_a_third(make):
    texts = ["big group"] * 540 + [f"pair {i // 2}" for i in range(400)] + [f"single {i}" for i in range(660)]
    rows = sharding.assign(make(texts)).collect()
    assert set(Counter(r.shard for r in rows).values()) == {200}
    at = {}
    for row in rows:
        at.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert [text for text, shards in at.items() if len(shards) > 1] == ["big group"]


def test_groups_of_most_of_a_shard_stay_whole(make):
    texts = [f"group {i // 70}" for i in range(210)] + [f"single {i}" for i in range(190)]
    at = {}
    for row in sharding.assign(make(texts), 4).collect():
        at.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert all(len(shards) == 1 for shards in at.values())


def test_given_columns_with_names_used_inside_are_kept(make):
    base = prose(1, 60)
    names = ["text_hash", "root", "component_id", "hash", "id", "given", "fingerprint"]
    documents = make([base, base, prose(2, 60)]).select("*", *(F.concat(F.lit(name), "doc_id").alias(name) for name in names))
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(tuple(row[name] for name in names) for row in kept.collect()) == [tuple(f"{name}{i}" for name in names) for i in (0, 2)]


def test_groups_get_places_where_they_fit_whole():
    assert sharding.berths({2: 3, 5: 1}, [4, 6, 1]) == [(5, 0, 0, 1), (2, 0, 1, 0)]


def test_shards_are_even_and_keep_equal_texts_together(make, odd_texts):
    texts = [*odd_texts, *[prose(i // 3, 5) for i in range(60)], *["big group"] * 50]
    rows = sharding.assign(make(texts), 4).collect()
    loads = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(loads.values()) - min(loads.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in loads.items())
    cut = [text for text in set(texts) if len({r.shard for r in rows if texts[r.doc_id] == text}) > 1]
    assert len(cut) <= 4


def test_chat_examples_train_each_reply_once(spark):
    # Made-up turns with the template's own control strings in them.
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", r"<\|text|> \ a"), (1, 2, "user", None), (1, 3, "assistant", ""),
             (1, 4, None, "<|turn|>"), (2, None, "user", "only")]
    rows = chat_examples.examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = rows.withColumn("turns", chat_examples.read_turns(F.col("text"))).orderBy("conv_id", "example").collect()
    assert [len(r.turns) for r in found] == [2, 4, 5, 1]
    assert [tuple(t) for t in found[2].turns] == [(role or "", text or "") for _, _, role, text in turns[:5]]
    assert [r.text[r.loss_start : r.loss_start + r.loss_length] for r in found] == [r"<\\|text|> \ a", "", "", ""]


def test_damage_is_found_where_it_is(spark, tmp_path):
    # Made-up pages and made-up damage: a longer, a shorter and a lost record, one added, one with another id.
    rows = [(i, f"http://x/{i}", prose(i, 30)) for i in range(300)] + [(None, None, None)] * 2
    altered = {41: prose(41, 33), 200: "short"}
    replicas = {
        "same": rows,
        "changed": [(i, url, altered.get(i, html)) for i, url, html in rows],
        "lost": [row for row in rows if row[0] != 7],
        "added": [*rows[:150], (999, "http://x/999", "new"), *rows[150:]],
        "renamed": [(1234 if i == 66 else i, url, html) for i, url, html in rows],
    }
    trees, starts = {}, {}
    for name, pages in {"original": rows, **replicas}.items():
        frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
        warc_fixity.write_archive(frame, f"{tmp_path}/{name}", records_per_file=1000)
        trees[name] = warc_fixity.merkle_tree(spark, f"{tmp_path}/{name}")
        starts[name] = {r.record: r.start for r in trees[name].where("level = 0").collect()}
    place = lambda name, page: starts[name][f"<urn:page:{page}> 1"]
    found = {name: sorted((r.status, r.offset) for r in warc_fixity.damage(trees["original"], trees[name]).collect()) for name in replicas}
    assert found == {
        "same": [],
        "changed": [("changed", place("original", 41)), ("changed", place("original", 200))],
        "lost": [("missing", place("original", 7))],
        "added": [("added", place("added", 999))],
        "renamed": [("changed", place("original", 66))],
    }
