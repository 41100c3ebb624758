"""Find all word n-gram matches between texts and a set of indexed items."""

from collections.abc import Iterator

import numpy as np

from signalframe.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

FILTER_BITS = 21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramIndex:
    """Hash-sorted index of the n-grams of length ``size`` in the selected items of a ragged array.

    Hash collisions can cause false positives but never false negatives.
    """

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, item_ids: np.ndarray, size: int
    ):
        counts = np.diff(offsets)[item_ids] - size + 1
        starts = concat_ranges(offsets[item_ids], counts)
        ngram_item_ids = item_ids.repeat(counts)
        hashes = _hash_ngrams(terms, size)[starts]
        order = hashes.argsort(kind="stable")
        unique_indices = order[is_run_start(hashes[order], ngram_item_ids[order])]
        self._size = size
        self._hashes = hashes[unique_indices]
        self._items = ngram_item_ids[unique_indices]
        self._places = starts[unique_indices] - offsets[self._items]
        self._is_used = np.zeros(2**FILTER_BITS, bool)
        self._is_used[_get_filter_indices(self._hashes)] = True

    def hits(
        self, terms: np.ndarray, offsets: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, aligned start word) matches, at most ``batch_size`` at a time.

        An n-gram that repeats within an item is aligned to its first occurrence.
        """
        hashes = _hash_ngrams(terms, self._size)
        starts = np.flatnonzero(self._is_used[_get_filter_indices(hashes)])
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        low, high = (
            self._hashes.searchsorted(hashes[starts], side)
            for side in ("left", "right")
        )
        match_offsets = lengths_to_offsets(
            (high - low) * (starts + self._size <= offsets[text_ids + 1])
        )
        for batch_start in range(0, match_offsets[-1], batch_size):
            match_ids = np.arange(
                batch_start, min(batch_start + batch_size, match_offsets[-1])
            )
            query_indices = np.searchsorted(match_offsets, match_ids, "right") - 1
            entry_indices = (
                low[query_indices] + match_ids - match_offsets[query_indices]
            )
            item_starts = (
                starts[query_indices]
                - offsets[text_ids[query_indices]]
                - self._places[entry_indices]
            )
            yield np.unique(
                [text_ids[query_indices], self._items[entry_indices], item_starts],
                axis=1,
            )


def _hash_ngrams(terms: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(max(len(terms) - size + 1, 0), np.uint64)
    for i in range(size):
        hashes += terms[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _get_filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).view(np.int64)
