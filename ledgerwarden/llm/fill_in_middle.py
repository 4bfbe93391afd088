"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

One match of ``(unit)*`` over a whole text keeps every repetition of the unit
(a line with its line end), so the matcher's own list of ends gives the number
of units and both cut offsets. Where a text is cut, and how its parts are
ordered, follows from a hash of its key and a seed: every run gives the same
examples, whatever the partitions.

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for a share of the texts, for empty texts and
  for those that hold a mark themselves, so that every example can be undone

Defined results: a null text counts as empty; a null key is hashed as an empty
one; rows with equal keys and texts give equal examples; extra columns are
ignored; an empty table gives no rows. Texts of any length are read whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables

LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The matcher keeps about 200 bytes for each unit of a match, so a longer text is matched in parts that end with a line.
MATCH_CHARS = 1 << 18
SLICE_CHARS = 1 << 22


@dataclass(frozen=True)
class Choices:
    """Per cent of the texts that are cut, and of those the per cent with the suffix first."""

    cut: int = 100
    suffix_first: int = 50
    seed: int = 7


def line_ends(text: str) -> array:
    """The offset behind each line of a text."""
    ends, start = array("q"), 0
    while start < len(text):
        stop = start + MATCH_CHARS
        if stop < len(text):
            stop = text.rfind("\n", start, stop) + 1 or text.find("\n", stop) + 1
        ends.extend(LINES.fullmatch(text, start, stop or len(text)).ends(1))
        start = stop or len(text)
    return ends


def example(key: object, text: str, choices: Choices) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the finished example."""
    ends = line_ends(text)
    digest = hashlib.sha256(f"{choices.seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, whether, order = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= choices.cut:
        return len(ends), "plain", None, None, text
    first, last = sorted((one % (len(ends) + 1), two % (len(ends) + 1)))
    start, stop = (ends[cut - 1] if cut else 0 for cut in (first, last))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < choices.suffix_first:
        return len(ends), "spm", start, stop - start, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return len(ends), "psm", start, stop - start, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def examples(documents: DataFrame, choices: Choices = Choices()) -> DataFrame:
    """``doc_id``, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every text."""
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, made, size = 0, [], 0
            for place, (key, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1)), 1):
                made.append(example(key, text.as_py() or "", choices))
                size += len(made[-1][-1])
                if size >= SLICE_CHARS or place == batch.num_rows:
                    columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*made), fields)]
                    keys = batch.column(0).slice(first, place - first)
                    yield pa.RecordBatch.from_arrays([keys, *columns], ["doc_id", *(name for name, _ in fields)])
                    first, made, size = place, [], 0

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""

    def part(mark: str) -> Column:
        found = F.split_part(output, F.lit(mark), F.lit(2))
        for following in {PREFIX, SUFFIX, MIDDLE} - {mark}:
            found = F.split_part(found, F.lit(following), F.lit(1))
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, as sizes and digests, with the text rebuilt from it."""
    made = examples(tables.read(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
