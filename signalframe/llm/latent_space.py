"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passages.

Texts are encoded as sequences of term ids, with 0 for out-of-vocabulary words. A passage is two
adjacent segments of ``PASSAGE_STRIDE`` words, so passages overlap by half and cover a text of any
length.

The passage-term matrix ``A`` is never materialized. Each task multiplies a tall-skinny random
matrix by its rows of ``A`` and then by their transpose. Spark sums these partial results into
``A.T @ A @ Omega``, from which the singular vectors are computed (Halko, Martinsson and Tropp,
2011). The size of that matrix depends on the vocabulary, not on the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalframe.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_python_bytes,
    concat_ranges,
)
from signalframe.llm.tasks import cache_per_worker, slice_batches

PASSAGE_STRIDE = 16
POWER_ITERATIONS = 16
POWER_STEPS = 3
SEED = 0

SLICE_BYTES = 512 * 1024
CACHED_ROWS = 64
NUMBERS_PER_MESSAGE = 2**14


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    Each row of ``stretches`` is one segment. Passage ``i`` spans segments ``firsts[i]`` and
    ``firsts[i] + 1``.
    """

    stretches: np.ndarray
    firsts: np.ndarray
    text_numbers: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> "Passages":
        lengths = np.diff(offsets)
        segment_counts = np.where(
            lengths > 0, np.maximum(-(-lengths // PASSAGE_STRIDE), 2), 0
        )
        segment_offsets = lengths_to_offsets(segment_counts)
        padded = np.zeros(segment_offsets[-1] * PASSAGE_STRIDE, terms.dtype)
        padded[concat_ranges(segment_offsets[:-1] * PASSAGE_STRIDE, lengths)] = terms
        first_segments = concat_ranges(
            segment_offsets[:-1], np.maximum(segment_counts - 1, 0)
        )
        text_indices = offsets_to_parent_indices(segment_offsets)[first_segments]
        word_offsets = (first_segments - segment_offsets[text_indices]) * PASSAGE_STRIDE
        return cls(
            padded.reshape(-1, PASSAGE_STRIDE),
            first_segments,
            text_indices,
            word_offsets,
        )

    def sorted_terms(self) -> np.ndarray:
        return np.sort(
            np.hstack([self.stretches[self.firsts], self.stretches[self.firsts + 1]])
        )

    def frequencies(self, vocab_size: int) -> np.ndarray:
        """Count the passages containing each term. Index 0 holds the total number of passages."""
        terms = self.sorted_terms()
        counts = np.bincount(
            terms[np.diff(terms, prepend=0) != 0], minlength=vocab_size
        )
        counts[0] = len(terms)
        return counts

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the term-count matrix by a matrix with one row per term. Row 0 must be zero."""
        segment_sums = _sum_selected_rows(term_matrix, self.stretches)
        return (segment_sums[:-1] + segment_sums[1:])[self.firsts]

    def transposed_times(
        self, passage_matrix: np.ndarray, vocab_size: int
    ) -> np.ndarray:
        """Multiply the transposed term-count matrix by a matrix with one row per passage."""
        padded = np.zeros(
            (len(self.stretches) + 2, passage_matrix.shape[1]), passage_matrix.dtype
        )
        padded[self.firsts + 2] = passage_matrix
        partial_sums = padded[:-1] + padded[1:]
        terms = self.stretches.ravel()
        counts = np.bincount(terms, minlength=vocab_size)
        rows = terms.argsort(kind="stable")[counts[0] :] // PASSAGE_STRIDE + 1
        counts[0] = 0
        while counts.max() > 1:
            group_counts = -(-counts // PASSAGE_STRIDE)
            indices = np.zeros((group_counts.sum() + 1) * PASSAGE_STRIDE, np.int64)
            indices[
                concat_ranges(
                    (lengths_to_offsets(group_counts)[:-1] + 1) * PASSAGE_STRIDE, counts
                )
            ] = rows
            partial_sums = _sum_selected_rows(
                partial_sums, indices.reshape(-1, PASSAGE_STRIDE)
            )
            counts = group_counts
            rows = np.arange(1, len(partial_sums))
        result = np.zeros((vocab_size, partial_sums.shape[1]), partial_sums.dtype)
        result[counts > 0] = partial_sums[rows]
        return result


def fit_term_vectors(
    corpus: DataFrame, queries: Passages, vocab_size: int, rank: int
) -> np.ndarray:
    """Fit IDF-weighted term vectors whose sum over a passage gives its latent vector.

    ``corpus`` stores each text's term ids in a binary ``terms`` column, and all of its passages are
    used. The passages to search for, ``queries``, get the same total weight as the corpus;
    otherwise the corpus's most frequent words would dominate the few latent dimensions.
    """
    term_type = queries.stretches.dtype

    def aggregate_corpus(
        map_fn: Callable[[Passages], np.ndarray], zero_value: np.ndarray
    ) -> np.ndarray:
        return _sum_over_corpus(
            corpus,
            lambda terms: map_fn(Passages.of(*decode_term_lists(terms, term_type))),
            zero_value,
        )

    corpus_frequencies = aggregate_corpus(
        lambda passages: passages.frequencies(vocab_size),
        np.zeros(vocab_size, np.int64),
    )
    frequencies = corpus_frequencies + queries.frequencies(vocab_size)
    idf = np.log1p(frequencies[0] / frequencies.clip(1)).astype(np.float32)[:, None]
    idf[0] = 0
    corpus_mass = max(float(corpus_frequencies @ idf[:, 0] ** 2), 1.0)
    query_masses = queries.times(idf**2) * len(queries.firsts)

    def apply_query_gram(matrix: np.ndarray) -> np.ndarray:
        return idf * queries.transposed_times(
            queries.times(idf * matrix) / query_masses, vocab_size
        )

    # The queries account for nearly all the leading directions, so power iteration on them alone
    # gives a basis that is accurate enough for a single pass over the corpus.
    sketch_size = min(rank + POWER_ITERATIONS, vocab_size)
    basis = np.random.default_rng(SEED).standard_normal((vocab_size, sketch_size))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(apply_query_gram(basis) + 1e-9 * basis).Q
    weighted_basis = (idf * basis).astype(np.float32)
    corpus_sketch = aggregate_corpus(
        lambda passages: passages.transposed_times(
            passages.times(weighted_basis), vocab_size
        ),
        np.zeros_like(weighted_basis),
    )
    sketch = apply_query_gram(basis) + idf * corpus_sketch / corpus_mass
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_stable = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable]))
    return (idf * np.linalg.svd(factor, full_matrices=False).U[:, :rank]).astype(
        np.float32
    )


def decode_term_lists(
    column: pa.Array, term_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of term ids into a ragged array of (values, offsets)."""
    data, offsets = flatten_bytes(column)
    return data.view(term_type), offsets // term_type.itemsize


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(PASSAGE_STRIDE, matrix.dtype)
    for start in range(0, len(indices), CACHED_ROWS):
        rows = matrix.take(indices[start : start + CACHED_ROWS].T, axis=0)
        np.dot(
            ones,
            rows.reshape(PASSAGE_STRIDE, -1),
            out=sums[start : start + CACHED_ROWS].ravel(),
        )
    return sums


def _sum_over_corpus(
    corpus: DataFrame, map_fn: Callable[[pa.Array], np.ndarray], zero_value: np.ndarray
) -> np.ndarray:
    """Sum ``map_fn`` over all slices of ``terms``: per partition, then across partitions by chunk.

    Only the final sum is collected, so driver memory does not grow with the number of tasks.
    """
    get_map_fn = cache_per_worker(corpus.sparkSession, lambda: map_fn)
    shape = zero_value.shape
    dtype = zero_value.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in slice_batches(batches, "terms", SLICE_BYTES):
            total += get_map_fn()(batch["terms"])
        if total.any():
            chunks = np.array_split(
                total.ravel(), -(-total.size // NUMBERS_PER_MESSAGE)
            )
            payloads = [chunk.tobytes() for chunk in chunks]
            yield pa.record_batch(
                {"piece": np.arange(len(chunks)), "numbers": payloads}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, payload in zip(
                batch["piece"].to_pylist(), to_python_bytes(batch["numbers"])
            ):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    payload, dtype
                ).astype(float)
        for chunk_id, total in totals.items():
            yield pa.record_batch(
                {"piece": [chunk_id], "numbers": [total.astype(dtype).tobytes()]}
            )

    schema = "piece bigint, numbers binary"
    partial_sums = corpus.select("terms").mapInArrow(sum_partition, schema)
    chunks = sorted(
        partial_sums.repartition("piece")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    )
    if not chunks:
        return zero_value
    return np.frombuffer(b"".join(chunk.numbers for chunk in chunks), dtype).reshape(
        shape
    )
