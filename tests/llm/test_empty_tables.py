"""Every corpus operator on a table without rows, and the stages one after the other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwarden.llm import (
    chat_examples,
    fingerprints,
    language_mixture,
    line_quality,
    packing,
    sharding,
    simhash,
    token_grammar,
    tree_encoding,
    warc_fixity,
)


@pytest.fixture(scope="module")
def empty(make):
    return make([])


def test_document_operators_return_no_rows(spark, empty, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    token_grammar.write_shards(empty, f"{tmp_path}/shards", path, end_id=1)
    results = {
        "fingerprints": fingerprints.with_fingerprint(empty, fingerprints.lexicon(empty)),
        "languages": language_mixture.detect(empty, language_mixture.fit(empty)),
        "quality": line_quality.clean(empty),
        "packing": packing.pack(empty, path, end_id=1),
        "shards": sharding.assign(empty, 3),
        "copies": simhash.near_copies(empty),
        "token files": token_grammar.read_documents(spark, f"{tmp_path}/shards"),
        "encoding": tree_encoding.decode(tree_encoding.encode(empty, path), path),
    }
    assert {name: found.count() for name, found in results.items()} == dict.fromkeys(results, 0)


def test_chats_and_archives_return_no_rows(spark, tmp_path):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_examples.digests(chat_examples.examples(turns)).count() == 0
    warc_fixity.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/none")
    tree = warc_fixity.merkle_tree(spark, f"{tmp_path}/none")
    assert warc_fixity.damage(tree, tree).count() == 0


def test_stages_keep_columns_and_drop_what_they_reject(spark, make, tmp_path):
    # Made-up documents: distinct prose, one exact copy, one text that is too short, one without a text.
    prose = [" ".join(f"{a}{b}{i}word" for a in "abcdefgh" for b in "klmnopqr") for i in "xyz"]
    documents = make([*prose, prose[0], "short", None]).selectExpr("* except (lang)", "'en' as lang")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == {0, 1, 2}


def test_documents_without_any_label_pass_the_language_stage(spark, make):
    documents = make(["some plain words", "12 !", None, "日本語"])
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert sorted((row.doc_id, row.lang) for row in kept.collect()) == [(0, None), (3, None)]


def test_given_columns_pass_the_language_stage(spark, make):
    documents = make(["some plain words"]).withColumn("languages", F.lit("as given")).withColumn("given", F.lit(1))
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert kept.columns == documents.columns and kept.collect() == documents.collect()


def test_a_text_in_several_languages_passes_the_language_stage(spark, make):
    # Made-up languages, each with letters of its own, and one text with equal parts of all four.
    words = ["abc cab bca ", "mno nom omn ", "rst str tsr ", "xyz zyx yxz "]
    documents = make([*[word * 20 for word in words], "".join(word * 20 for word in words)])
    labelled = documents.withColumn("lang", F.element_at(F.array(*map(F.lit, ["aa", "bb", "cc", "dd", None])), F.col("doc_id").cast("int") + 1))
    assert corpus_pipeline.identify_language(spark, labelled, "").count() == 5
