"""Alignment of the tokens of two tokenizers over the same text.

Both tokenizers cut a text at byte offsets. Offsets where tokens of both end are
found by galloping: the shorter list of ends is walked, and for each of its ends an
exponential, then a binary search goes on in the longer list from where the last one
stopped. Common ends cut the tokens into groups that cover the same text. The rank of
an end in the other list also tells which tokens overlap: the ranks at a token's two
ends bound the range of those it shares a byte with.

* tokenizer A is byte-level (``tokenizers`` library) and reads a space before the text;
* tokenizer B is made of pieces (``sentencepiece``), which adds that space itself.

Neither merges across the border between a character and a following space, so a token
of both ends there: each different word is aligned once by a worker and texts are put together
from their words. Strings of special tokens are ordinary text to both. Token pairs are then counted over the whole collection. The most frequent pairs go to every task:
at most ``COMMON_PAIRS`` pairs can hold that share of all links each, however
large the collection. The others are joined by their pair, so none is a hot key.

Defined results: a null or empty text has no tokens, and neither has one that the
two tokenizers read as different bytes (a normalised character, say); rows with
equal keys are aligned each; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.llm import tables, tokens

SPACE = "▁"
COMMON_PAIRS = 50_000
KNOWN_WORDS = 300_000
LONG_WORD = 1 << 16
SLICE_CHARS = 1 << 20
ID_BITS = 20
ARRAYS = ("a_ids", "b_ids", "overlaps", "closes")


@lru_cache(maxsize=2)
def byte_level(path: str):
    """Tokenizer A and the bytes behind each id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    letters = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    own = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for text, number in tokenizer.get_vocab(with_added_tokens=True).items():
        own[number] = text.encode() if text in special else bytes(letters[c] for c in text)
    return tokenizer, own


@lru_cache(maxsize=2)
def pieces(path: str):
    """Tokenizer B and the bytes behind each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        own.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.replace(SPACE, " ").encode())
        if re.search(f"[^{SPACE}]{SPACE}", piece):
            raise ValueError(f"{path} has pieces of several words")
    return model, own


def ranks(shorter: array, longer: array) -> np.ndarray:
    """For each end in ``shorter``, how many ends in ``longer`` lie before it; both ascend and end alike."""
    found, at, last = array("q"), 0, len(longer) - 1
    for end in shorter:
        if longer[at] < end:
            step = 1
            while at + step < last and longer[at + step] < end:
                step *= 2
            at = bisect_left(longer, end, at + step // 2 + 1, min(at + step, last) + 1)
        found.append(at)
    return np.frombuffer(found, np.int64)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A: how many tokens of B share a byte with it, and whether one ends where it ends."""
    a, b = array("q", a_ends.tobytes()), array("q", b_ends.tobytes())
    if len(a) <= len(b):
        last = ranks(a, b)
        closes = b_ends[last] == a_ends
    else:
        behind = ranks(b, a)  # the token of A that holds each end of B
        closes = np.zeros(len(a), bool)
        closes[behind[a_ends[behind] == b_ends]] = True
        # Ends of B before the end of a token of A: those held by earlier tokens, and its own but a common one.
        last = np.cumsum(np.bincount(behind, minlength=len(a))) - closes
    first = np.concatenate([[0], last[:-1] + closes[:-1]])
    return last - first + 1, closes


class Words:
    """Aligns words, each with the space before it, and keeps the results of up to ``KNOWN_WORDS`` words."""

    def __init__(self, a_path: str, b_path: str):
        (self.a, self.a_bytes), (self.b, self.b_bytes) = byte_level(a_path), pieces(b_path)
        self.lone_space = [self.b.piece_to_id(SPACE)]
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        #: Where each known word's tokens of A and B start, the columns of all known words, and which words differ in bytes.
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.columns = [np.empty(0, kind) for kind in (np.int32, np.int32, np.int32, bool)]
        self.differs = np.empty(0, bool)

    def align(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The columns of ``ARRAYS`` for all texts: where each text's values start and end, and the values."""
        split = [tokens.BORDER.split(t) if tokens.BLANK_BEFORE_SPACE.search(f" {t}") else t.split(" ") for t in texts]
        unknown = set().union(*split).difference(self.known)
        if len(self.known) + len(unknown) > KNOWN_WORDS:
            self.clear()
            unknown = set().union(*split)
        self._learn(list(unknown))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, split)))
        left_out = np.array([not t for t in texts])
        left_out[text[self.differs[words]]] = True
        words, text = words[~left_out[text]], text[~left_out[text]]
        found = []
        for column, starts in zip(self.columns, (self.starts[side] for side in (0, 1, 0, 0))):
            sizes = starts[words + 1] - starts[words]
            places = np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
            ends = np.cumsum(np.bincount(text, sizes, len(texts))).astype(np.int64)
            found.append((np.concatenate([[0], ends]), column[places]))
        if len(max(unknown, key=len, default="")) > LONG_WORD:
            self.clear()
        return found

    def _learn(self, words: list[str]) -> None:
        ids = (
            [found.ids for found in self.a.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)],
            [found or self.lone_space for found in self.b.encode(words, num_threads=1)],
        )
        flat, ends, word_ends = [], [], []
        for own, rows in zip((self.a_bytes, self.b_bytes), ids):
            flat.append(list(chain.from_iterable(rows)))
            ends.append(np.cumsum(np.fromiter(map(len, map(own.__getitem__, flat[-1])), np.int64, len(flat[-1]))))
            word_ends.append(np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows))))
        # All new words at once: their ends ascend as in one long text, if every word has the same bytes in both.
        whole = "".join(f" {word}" for word in words).encode()
        differs = np.zeros(len(words), bool)
        if not all(b"".join(map(own.__getitem__, numbers)) == whole for own, numbers in zip((self.a_bytes, self.b_bytes), flat)):
            for place, (word, *both) in enumerate(zip(words, *ids)):
                raw = f" {word}".encode()
                differs[place] = any(b"".join(map(own.__getitem__, i)) != raw for own, i in zip((self.a_bytes, self.b_bytes), both))
            same = [word for word, other in zip(words, differs) if not other]
            self._learn(same)
            words = [word for word, other in zip(words, differs) if other]
            flat, ends, word_ends = [[], []], [], [np.zeros(len(words), np.int64)] * 2
            differs = np.ones(len(words), bool)
        count, closes = overlaps(*ends) if flat[0] else ((), ())
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.differs = np.concatenate([self.differs, differs])
        self.starts = [np.concatenate([old, old[-1] + new]) for old, new in zip(self.starts, word_ends)]
        self.columns = [np.concatenate([old, np.asarray(new, old.dtype)]) for old, new in zip(self.columns, (*flat, count, closes))]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Words:
    """One aligner for all tasks of a Python worker."""
    return Words(a_path, b_path)


def aligned_slices(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    """Keys and texts in, keys and the columns of ``ARRAYS`` out, in slices of about ``SLICE_CHARS`` characters."""
    for batch in batches:
        first, held, size = 0, [], 0
        for place, text in enumerate(batch.column(1), 1):
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size >= SLICE_CHARS or place == batch.num_rows:
                found = aligner(a_path, b_path).align(held)
                columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for ends, values in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(held)), *columns], ["doc_id", *ARRAYS])
                first, held, size = place, [], 0


def align(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The tokens of every text under both tokenizers and how they overlap.

    ``doc_id``, ``a_ids`` and ``b_ids``; for each token of A, ``overlaps``, the number of
    tokens of B it shares a byte with, and ``closes``, true where a group ends.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, a_ids array<int>, b_ids array<int>, overlaps array<int>, closes array<boolean>"
    return documents.select("doc_id", "text").mapInArrow(lambda batches: aligned_slices(batches, a_path, b_path), schema)


class Links:
    """All overlapping token pairs of a batch of aligned texts, as one array over all its texts."""

    def __init__(self, batch: pa.RecordBatch):
        columns = [batch.column(name) for name in ARRAYS]
        self.a, self.b, count, closes = (column.flatten().to_numpy(zero_copy_only=False) for column in columns)
        self.n_a, self.n_b = (np.diff(column.offsets.to_numpy()) for column in columns[:2])
        # A token starts at the token of B after the last one's, or within it if that one did not end with it.
        last = np.cumsum(count - 1) + np.concatenate([[0], np.cumsum(closes)[:-1]]) if len(count) else count
        self.closes, owner = closes, np.repeat(np.arange(len(self.n_a)), self.n_a)
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        self.n_links = np.bincount(owner, count, len(self.n_a)).astype(np.int64)
        self.n_groups = np.bincount(owner, closes, len(self.n_a)).astype(np.int64)
        b = self.b[np.repeat(last - count + 1, count) + within]
        self.keys = np.repeat(owner << 2 * ID_BITS | self.a.astype(np.int64) << ID_BITS, count) | b

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links for every different pair of each text."""
        keys, times = np.unique(self.keys, return_counts=True)
        return keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1, times


@lru_cache(maxsize=1)
def marked_ids(count: int) -> list[str]:
    """Every id in decimal with each of the marks that may follow it."""
    return [f"{number}{mark}" for number in range(count) for mark in ",|;"]


def group_texts(own: Links, batch: pa.RecordBatch) -> Iterator[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``, the ids of A before those of B."""
    a_group = np.concatenate([[0], np.cumsum(own.closes)[:-1]]) if len(own.a) else own.a
    counts = batch.column("overlaps").flatten().to_numpy()
    # Groups hold as many tokens of B as their overlaps, less those counted twice because two tokens of A share them.
    sizes = np.bincount(a_group, counts - ~own.closes, int(own.closes.sum())).astype(np.int64)
    b_group = np.repeat(np.arange(len(sizes)), sizes)
    group, ids = np.concatenate([a_group, b_group]), np.concatenate([own.a, own.b])
    order = np.argsort(group, kind="stable")
    side, group = (order >= len(own.a)).astype(np.int8), group[order]
    mark = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0) > 0)
    labels = marked_ids(1 << int(ids.max(initial=0)).bit_length())
    start, codes = 0, (ids[order] * 3 + mark).tolist()
    for size in (own.n_a + own.n_b).tolist():
        yield "".join(map(labels.__getitem__, codes[start : start + size]))[:-1]
        start += size


def links(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """The linked token pairs of every text: pairs of tokens that share a byte.

    ``doc_id``; the numbers of tokens, groups and links; ``groups_sha256``, a digest of the groups
    as written by :func:`group_texts`; ``pairs``, the different pairs (id of A times 2**20, plus id of B),
    and ``times``, how often each is linked. Texts are aligned and linked slice by slice, so the
    token arrays never leave the worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in aligned_slices(batches, a_path, b_path):
            own = Links(batch)
            doc, pairs, times = own.distinct()
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=batch.num_rows))])
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in group_texts(own, batch)]
            numbers = [pa.array(n, pa.int64()) for n in (own.n_a, own.n_b, own.n_groups, own.n_links)]
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (pairs, times)]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(digests, pa.string()), *lists], names)

    key = documents.schema["doc_id"].dataType.simpleString()
    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    schema = f"doc_id {key}, {numbers}, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair``, the number of ``documents`` that link it, and ``best``: no other pair of its id of A is in more."""
    counts = tables.stored(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("highest"))
    return counts.withColumn("a", a).join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_counts(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``linked`` (stored) with ``n_best``, its links of best pairs, and ``count_sum``, the documents of all links added up."""
    given = linked.columns
    linked = linked.withColumn("row", F.monotonically_increasing_id())
    counts = tables.stored(counts, "pair-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") >= max(1, -(-total // COMMON_PAIRS))
    common = sorted(counts.where(is_common).collect())
    known = linked.sparkSession.sparkContext.broadcast([np.array([row[i] for row in common], np.int64) for i in range(3)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = known.value
        for batch in batches:
            rows, (own, times) = batch.num_rows, (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            doc = np.repeat(np.arange(rows), np.diff(batch.column("pairs").offsets.to_numpy()))
            at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
            hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = [np.bincount(doc[hit], times[hit] * values[at[hit]], rows).astype(np.int64) for values in (best, documents)]
            rare = np.flatnonzero(~hit)
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc[rare], minlength=rows))])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[rare])) for values in (own, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *lists], ["row", "n_best", "count_sum", "pairs", "times"])

    schema = "row bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>"
    found = tables.stored(linked.select("row", "pairs", "times").mapInArrow(run, schema), "counted-links")
    rare = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    joined = rare.join(counts.where(~is_common), "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("documents")).alias("count_sum")
    )
    sums = found.select("row", "n_best", "count_sum").unionByName(joined).groupBy("row").agg(*(F.sum(n).alias(n) for n in ("n_best", "count_sum")))
    return linked.join(sums, "row").select(*given, "n_best", "count_sum")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    linked = tables.stored(links(tables.read(spark, folder, "documents"), *paths), "linked-tokens")
    found = with_counts(linked, pair_counts(linked))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
