"""Token ids of whole texts, with each repeated word encoded once.

The public byte-pair tokenizers first split a text into words, signs and blanks,
and never merge across. A text may therefore be cut at some of these borders, its pieces
encoded on their own and the ids joined. Most pieces of a corpus repeat, so only
the different ones of many texts are encoded. A piece of plain letters is one
unit of every tokenizer here, so it goes straight to the merge rules; splitting
it first would take most of the time. Ids are little-endian unsigned 32-bit
integers throughout, as in the stored files.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BORDER = re.compile(r"(?<=\S) ")
BLANK_BEFORE_SPACE = re.compile(r"\s ")
#: The last two or three bytes, as a number, of the blanks that UTF-8 writes with as many.
WIDE_BLANKS = [int.from_bytes(chr(c).encode()) for c in range(128, 0x3001) if chr(c).isspace()]
#: Letters of the Latin-1 range; in UTF-8 those beyond ASCII begin with the byte ``WIDE``.
LETTERS, WIDE = "A-Za-zÀ-ÖØ-öø-ÿ", 0xC3
PLAIN = [chr(c) for c in range(256) if re.match(f"[{LETTERS}]", chr(c))]
IS_LETTER = np.array([c < 128 and chr(c) in PLAIN for c in range(256)])
IS_SIGN = np.array([32 < c < 127 and chr(c) not in PLAIN for c in range(256)])
#: Bytes of text whose different pieces are encoded together.
TOGETHER = 32 << 20


@lru_cache(maxsize=4)
def load(path: str):
    """The tokenizer stored at ``path``; one thread, as Spark runs a task on each core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def as_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Runs of ids that lie end to end in ``data``, as binary values."""
    offsets = 4 * np.concatenate([np.zeros(1, np.int64), ends])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def borders(data: np.ndarray) -> np.ndarray:
    """Whether UTF-8 text may be cut before each byte: at a space or line end after no blank."""
    at = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    before = data[at - 1]
    free = before > ord(" ")
    wide = np.flatnonzero(before > 127)
    two = data[at[wide] - 2].astype(np.int32) << 8 | before[wide]
    three = data[at[wide] - 3].astype(np.int32) << 16 | two
    free[wide] = ~(np.isin(two, WIDE_BLANKS, kind="sort") | np.isin(three, WIDE_BLANKS, kind="sort"))
    found = np.zeros(len(data), bool)
    found[at[free]] = True
    return found


def inner_borders(data: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """More places to cut: between a letter and a sign or digit, and after a single line end."""
    letter = IS_LETTER[data]
    letter[1:] |= (data[:-1] == WIDE) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    found = np.zeros(len(data), bool)
    found[1:] = letter[:-1] & IS_SIGN[data[1:]]
    found[1:] |= outer[:-1] & (data[:-1] == ord("\n")) & (data[1:] > ord(" ")) & (data[1:] <= WIDE) & (data[1:] != 0xC2)
    return found


class Encoder:
    """Encodes texts to the bytes of their ids; puts at most ``max_words`` words to the merge rules at once."""

    def __init__(self, path: str, max_words: int = 100_000):
        self.tokenizer = load(path)
        self.max_words = max_words
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forms = self._letter_forms()
        signs = "".join(map(chr, np.flatnonzero(IS_SIGN)))
        sample = "\n".join(f"{word}{sign}{word} {sign} {word}" for word in ["It", *self.added] for sign in [*signs, "'s", "\n", "é"])
        self.may_cut = True
        self.may_cut = self.forms is not None and next(self.encode([sample])) == self.whole([sample])[0]

    def _letter_forms(self) -> np.ndarray | None:
        """How the merge rules see a space and each plain letter; None if plain words may be split differently."""
        from tokenizers import Tokenizer, pre_tokenizers

        normalizer, splitter, model = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model
        if splitter is None:
            return None

        def units(text: str) -> list[str]:
            return [unit for unit, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        forms = {letter: units(letter)[0] for letter in PLAIN}
        word = "".join(forms.values())
        first, *rest = units(f" {''.join(PLAIN)}!?")
        if len(rest) != 1 or not first.endswith(word):
            return None
        forms |= {" ": first.removesuffix(word), "\n": "\n"}
        table = np.zeros((256, max(map(len, forms.values()))), "<u2")
        for letter, form in forms.items():
            table[ord(letter), : len(form)] = [ord(c) for c in form]
        self.merger = Tokenizer(model)
        self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        self.widths = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
        for text, number in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.widths[number] = len(text.removesuffix(suffix))
        return table

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of texts encoded in one piece each."""
        return [as_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """The ids of each text, equal to those of :meth:`whole`; null is an empty text."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", TOGETHER):
            if not self.may_cut:
                yield from self.whole(part.column("text").to_pylist())
                continue
            pieces, first = self._pieces(part.column("text"))
            pieces = pieces.dictionary_encode()
            ids = self._ids(pieces.dictionary, pieces.indices.to_numpy())
            raw = memoryview(ids.buffers()[2] or b"")
            for start, stop in pairwise(np.frombuffer(ids.buffers()[1], np.int64)[first].tolist()):
                yield bytes(raw[start:stop])

    def _pieces(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The pieces of all texts, and the number of the first piece of each text and of the end."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start, stop = offsets[[0, -1]].tolist()
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start:stop]
        offsets = offsets - start
        outer = borders(data)
        inner = inner_borders(data, outer)
        for token in self.added:  # such a token stays whole
            for text in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                inner[offsets[text] : offsets[text + 1]] = False
        is_cut = np.append(outer | inner, True)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(cuts, offsets)

    def _ids(self, pieces: pa.LargeStringArray, wanted: np.ndarray) -> pa.LargeBinaryArray:
        """The ids of the ``wanted`` ones of different pieces."""
        plain = pc.match_substring_regex(pieces, f"^ ?[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        words, others = pieces.filter(pa.array(plain)), pieces.filter(pa.array(~plain)).to_pylist()
        merged = [self._merged(words.slice(at, self.max_words)) for at in range(0, len(words), self.max_words)]
        place = np.empty(len(pieces), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(pieces))
        return pa.concat_arrays([*merged, pa.array(self.whole(others), pa.large_binary())]).take(pa.array(place[wanted]))

    def _merged(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of plain words, told apart by how many characters each id stands for."""
        row = pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words)
        lines = pc.binary_join(row, pa.scalar("\n", pa.large_string()))[0].as_py() + "\n"
        forms = self.forms[np.frombuffer(lines.encode("latin-1"), np.uint8)]
        forms = forms[forms > 0]
        ids = np.array(self.merger.encode_batch_fast([forms.tobytes().decode("utf-16-le")], add_special_tokens=False)[0].ids, "<u4")
        reached, ends = np.cumsum(self.widths[ids]), np.flatnonzero(forms == ord("\n")) - np.arange(len(words))
        last = np.searchsorted(reached, ends)
        if len(ids) == 0 or last[-1] != len(ids) - 1 or (reached[last] != ends).any():  # a letter without an id
            return pa.array(self.whole(words.to_pylist()), pa.large_binary())
        return binaries(ids, last + 1)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes of ``column``; a value stays whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)
