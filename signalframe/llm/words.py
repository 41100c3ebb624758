"""Split texts into dictionary-encoded words, so per-word work runs once per distinct word."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalframe.llm.arrays import value_lengths, lengths_to_offsets, to_python_bytes

# The bytes that separate words.
WHITE_SPACE = b"\t\n\x0b\x0c\r "

CACHE_SLOTS = 2**22
CACHE_BYTES = 32 * 1024**2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a ragged array of words. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    flat = word_lists.flatten()
    is_word = value_lengths(flat) > 0
    return (
        flat.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip non-alphanumeric characters, which may leave empty strings."""
    trimmed = pc.utf8_lower(pc.ascii_trim(words, string.punctuation))
    needs_cleaning = pc.invert(pc.utf8_is_alnum(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), r"[^\pL\pN\pM]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_cleaning, cleaned)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words per text: a ragged array of ``codes`` indexing ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class WordCache:
    """Memoizes an expensive function that maps an array of words to an array of values.

    Words and values are stored in Arrow, using a fifth of the memory of a dict. On a hash
    collision the first word keeps the slot, which favours frequent words. The cache is cleared
    once it exceeds ``CACHE_BYTES``.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._reset()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > CACHE_BYTES:
            self._reset()
        slots = (
            np.fromiter(map(hash, to_python_bytes(words)), np.int64, len(words))
            % CACHE_SLOTS
        )
        rows = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        insertable = misses[rows[misses] == 0]
        rows[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._rows[slots[insertable]] = rows[insertable]
        return self._values.take(rows)

    def _reset(self) -> None:
        """Clear the cache. Empty slots point to row 0, which holds an empty-string sentinel."""
        self._rows = np.zeros(CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._values = self._compute(self._words)
