"""Words of a text, and values kept per distinct word.

Natural text repeats its words, so work that depends on one word alone (its token
ids, its hash, its weight) is done once per distinct word and task, and looked up for
every other occurrence.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words, as a Spark pattern: blank and the characters 9 to 13.
# `bytes.split()` splits at the same six characters.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\f\r"


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


class PerWord(dict):
    """Values by word, made on first use, in about `room` bytes.

    When the words found lately fill half of the room, those found earlier are forgotten.
    """

    ENTRY_BYTES = 150

    def __init__(self, make: Callable[[bytes], object], room: int = 32 << 20):
        super().__init__()
        self.make, self.most, self.earlier = make, room // (2 * self.ENTRY_BYTES), {}

    def __missing__(self, word: bytes):
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
        value = self.earlier.get(word)
        if value is None:
            value = self.make(word)
        self[word] = value
        return value


_kept: dict[str, object] = {}


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """What the tasks of one operator share in a worker process.

    The first task of another operator releases it, so that memory never holds the words
    of several operators.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def tokenizer_json(path: str | None = None) -> str:
    """The definition of the tokenizer that cuts texts; by default `word_bpe_49k.json` of `TOKENIZER_DIR`.

    Read where the job starts and sent along with the tasks, so that executors need
    no copy of the file. Raises ValueError for a tokenizer whose tokens reach over
    white space, since these operators encode word by word.
    """
    from tokenizers import Tokenizer

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("So it,\n goes") != ids("so") + ids("it") + ids(",") + ids("goes"):
        raise ValueError("the tokenizer must drop white space between words and ignore case")
    return definition


ENDS, PLAIN = b".,;:!?'\"()", frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


def _stem(word: bytes) -> bytes:
    """The word without punctuation marks at its end, where tokens certainly end too."""
    stem = word.rstrip(ENDS)
    return stem if stem and stem[-1] in PLAIN else word


class TokenIds(PerWord):
    """Little-endian unsigned 32-bit token ids by word, in one string of bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        ids = lambda word: tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        # Finding ids is slow, so more words are kept than elsewhere.
        super().__init__(lambda word: struct.pack(f"<{len(found := ids(word))}I", *found), 128 << 20)

    def __missing__(self, word: bytes) -> bytes:
        stem = _stem(word)
        return super().__missing__(word) if stem == word else self[stem] + self[word[len(stem) :]]

    def encode(self, text: bytes) -> bytes:
        """All ids of a text. The tokenizer ignores case, but for its special tokens."""
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


def token_ids(definition: str) -> TokenIds:
    """The ids found so far, shared by the tasks that one worker process runs."""
    return kept_by_worker(f"token ids {hash(definition)}", lambda: TokenIds(definition))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the SplitMix64 generator)."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values


def column_values(batches: Iterator, names: list[str]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)
