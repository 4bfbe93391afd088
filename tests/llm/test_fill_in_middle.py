"""Fill-in-the-middle examples against a plain loop over the lines."""

from __future__ import annotations

import hashlib
import re

from ledgerwarden.llm import fill_in_middle


def expected(key, text):
    """The same example by walking over the lines one by one."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_loop_and_can_be_undone(make, odd_texts):
    # Made-up texts: marks of the format, half marks at the cuts, many blank lines, several MB.
    texts = [*odd_texts, "a <M> b\nc", "<\nP>\n<S\n>\n" * 3, "\n" * 700, "é日\n𝄞\n" * 5, "ab\n" * 900_000 + "end", "z" * 600_000, "q\r\nr\n" * 9]
    rows = fill_in_middle.examples(make(texts))
    found = rows.withColumn("restored", fill_in_middle.restored(rows.output, rows.form)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected(row.doc_id, text)
        assert row.restored == text


def test_shares_of_the_forms(make):
    rows = fill_in_middle.examples(make(["one\ntwo\nthree"] * 400), fill_in_middle.Choices(cut=50, suffix_first=0)).collect()
    forms = [row.form for row in rows]
    assert "spm" not in forms and 140 < forms.count("plain") < 260


def test_null_keys_and_empty_tables(make):
    documents = make(["a\nb", "a\nb"]).selectExpr("cast(null as bigint) doc_id", "text", "'x' n", "'y' output")
    assert len(set(fill_in_middle.examples(documents).collect())) == 1
    assert fill_in_middle.examples(make([])).count() == 0
