"""Sentence segmentation and word normalization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from signalframe.llm.arrays import (
    to_list_array,
    value_lengths,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)
from signalframe.llm.words import Words, normalize_words

SENTENCE_WORDS = 32
SPELLED_OUT_LETTERS = 3


@dataclass(frozen=True)
class Sentences:
    """A batch of sentences, with the normalized ``words`` and source text index of each."""

    words: Words
    text_numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split at line breaks, after words ending in ``.!?``, and every ``SENTENCE_WORDS`` words."""
        raw_words = Words.of(pc.replace_substring(texts, "\n", ". "))
        normalized = normalize_words(raw_words.spellings).dictionary_encode()
        is_sentence_end = np.asarray(
            pc.not_equal(
                pc.ascii_rtrim(raw_words.spellings, ".!?"), raw_words.spellings
            )
        )
        text_indices = offsets_to_parent_indices(raw_words.offsets)
        sentence_ids = lengths_to_offsets(is_sentence_end[raw_words.codes])[:-1]
        codes = normalized.indices.to_numpy()[raw_words.codes]
        vocabulary, keep_mask = _merge_spaced_letters(
            normalized.dictionary, codes, text_indices
        )

        text_indices = text_indices[keep_mask]
        codes = codes[keep_mask]
        is_start = is_run_start(text_indices, sentence_ids[keep_mask])
        word_positions = (
            np.arange(len(is_start)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        )
        starts = np.flatnonzero(word_positions % SENTENCE_WORDS == 0)
        return cls(
            Words(vocabulary, codes, np.append(starts, len(codes))),
            text_indices[starts],
        )

    def spelled(self, indices: pa.Array) -> pa.Array:
        sentence_codes = to_list_array(self.words.codes, self.words.offsets).take(
            indices
        )
        words = self.words.spellings.take(sentence_codes.flatten())
        return pc.binary_join(
            to_list_array(words, lengths_to_offsets(value_lengths(sentence_codes))), " "
        )


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate words within each list, returning parallel arrays of list indices and codes."""
    pairs = np.sort(offsets_to_parent_indices(words.offsets) << 32 | words.codes)
    return np.divmod(pairs[is_run_start(pairs)], 2**32)


def _merge_spaced_letters(
    vocabulary: pa.Array, codes: np.ndarray, text_indices: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge spaced letters such as "w o r d" into one word.

    Modifies ``codes`` in place, replacing the first letter's code with that of the merged word.
    Returns the extended vocabulary and a mask of the codes that still represent a word.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    letter_indices = np.flatnonzero(lengths == 1)
    run_starts = np.flatnonzero(
        is_run_start(
            letter_indices - np.arange(len(letter_indices)),
            text_indices[letter_indices],
        )
    )
    run_lengths = np.diff(run_starts, append=len(letter_indices))
    is_word = run_lengths >= SPELLED_OUT_LETTERS
    word_starts = letter_indices[run_starts[is_word]]
    run_lengths = run_lengths[is_word]
    merged_indices = concat_ranges(word_starts, run_lengths)
    merged_words = pc.binary_join(
        to_list_array(
            vocabulary.take(codes[merged_indices]), lengths_to_offsets(run_lengths)
        ),
        "",
    )
    lengths[merged_indices], lengths[word_starts] = 0, run_lengths
    codes[word_starts] = len(vocabulary) + np.arange(len(word_starts))
    return pa.concat_arrays([vocabulary, merged_words]), lengths > 0
