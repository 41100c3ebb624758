"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies an occurrence's weight by ``DECAY``, so an inserted, doubled or transposed
letter only weakens a match. Both word boundaries count as characters.

Occurrences span at most ``MAX_SPAN`` characters, which keeps the cost linear in word length.
The kernel is normalised and then squared, so that unrelated words score near zero.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from signalframe.llm.arrays import is_run_start, concat_ranges

MAX_SPAN = 6
DECAY = 0.75

# Small enough for a packed occurrence to fit in 63 bits, even if a batch uses all of Unicode.
WORDS_PER_STEP = 384

_WEIGHTS = DECAY ** np.arange(MAX_SPAN - 2)


class LandmarkKernel:
    """Compares words with a fixed list of landmarks using an inverted index of subsequences."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        self._known, feature_ids, self._owners, self._values = _vectorize_subsequences(
            self.landmarks
        )
        self._counts = np.bincount(feature_ids, minlength=len(self._known))
        self._starts = np.cumsum(self._counts) - self._counts

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in batches of rows."""
        for start in range(0, max(len(words), 1), WORDS_PER_STEP):
            yield self._rows(words[start : start + WORDS_PER_STEP])

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        return np.vstack(list(self.blocks(words)))

    def nystrom_map(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix(self.landmarks))
        is_stable = eigenvalues > 1e-6
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _rows(self, words: Sequence[str]) -> np.ndarray:
        vocabulary, feature_ids, word_ids, values = _vectorize_subsequences(words)
        _, query_features, landmark_features = np.intersect1d(
            vocabulary, self._known, True, return_indices=True
        )
        starts, counts = np.zeros((2, len(vocabulary)), np.int64)
        starts[query_features], counts[query_features] = (
            self._starts[landmark_features],
            self._counts[landmark_features],
        )
        match_counts = counts[feature_ids]
        landmark_count = len(self.landmarks)
        postings = concat_ranges(starts[feature_ids], match_counts)
        flat_indices = (word_ids * landmark_count).repeat(match_counts) + self._owners[
            postings
        ]
        cosines = np.bincount(
            flat_indices,
            values.repeat(match_counts) * self._values[postings],
            len(words) * landmark_count,
        )
        return np.square(cosines).reshape(len(words), landmark_count)


def _vectorize_subsequences(words: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Encode words as sparse unit vectors of subsequence weights.

    Returns the vocabulary of distinct subsequence codes, followed by the feature index, word index
    and value of each nonzero entry, in vocabulary order.
    """
    padded = "".join(f" {word} " for word in words)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    alphabet, char_ids = np.unique(code_points.astype(np.int64), return_inverse=True)
    word_ids = np.arange(len(words)).repeat(
        np.array([len(word) + 2 for word in words], np.int64)
    )
    # Pack each occurrence into one integer, which sorts ten times faster than multi-column rows.
    trigram_shape = [max(len(alphabet), 1)] * 3
    word_count = max(len(words), 1)
    occurrences = []
    for second, third in combinations(range(1, MAX_SPAN), 2):
        fields = (
            char_ids[:-third],
            char_ids[second : second - third],
            char_ids[third:],
            word_ids[third:],
        )
        packed = np.ravel_multi_index(
            (*fields, third - 2), (*trigram_shape, word_count, len(_WEIGHTS))
        )
        occurrences.append(packed[word_ids[:-third] == word_ids[third:]])
    entries, skip_counts = np.divmod(
        np.sort(np.concatenate(occurrences)), len(_WEIGHTS)
    )
    run_starts = np.flatnonzero(is_run_start(entries))
    values = np.add.reduceat(_WEIGHTS[skip_counts], run_starts)
    trigrams, word_ids = np.divmod(entries[run_starts], word_count)
    is_new_trigram = is_run_start(trigrams)
    trigram_code_points = alphabet[
        np.array(np.unravel_index(trigrams[is_new_trigram], trigram_shape))
    ]
    vocabulary = np.ravel_multi_index(trigram_code_points, [sys.maxunicode + 1] * 3)
    norms = np.sqrt(np.bincount(word_ids, values**2))
    return vocabulary, is_new_trigram.cumsum() - 1, word_ids, values / norms[word_ids]
