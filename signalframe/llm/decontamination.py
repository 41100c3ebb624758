"""Detect verbatim and paraphrased benchmark items in documents using latent semantic retrieval.

Every corpus passage is compared with the benchmark passages in a latent space, which is robust to
reordering and single-word substitutions. Surrounding text dilutes short copies in that space, so
every word n-gram is also looked up in an index of the items' n-grams. The region around each
similar passage or n-gram hit is then verified exactly, by counting the item's words that appear in
order and checking for the answer.
"""

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, inline, lit, make_valid_utf8

from signalframe.llm.arrays import (
    to_binary_array,
    value_lengths,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from signalframe.llm.documents import (
    DOC_KEY,
    pack_rows,
    doc_id,
    key_columns,
    unpack_rows,
    valid_utf8_text,
)
from signalframe.llm.latent_space import (
    SLICE_BYTES,
    PASSAGE_STRIDE,
    Passages,
    fit_term_vectors,
    decode_term_lists,
)
from signalframe.llm.shuffles import saved
from signalframe.llm.tasks import cache_per_worker, with_computed_columns
from signalframe.llm.word_runs import NgramIndex
from signalframe.llm.words import Words, normalize_words
from signalframe.operators.joins import union_all

FALLBACK_ANSWER_WORDS = 4

# Maximum length of a paraphrase, as a multiple of the item's word count.
MAX_SPREAD = 1.3

# Allow for text such as "Answer:" or a list of choices between a short item and its answer.
MAX_ANSWER_GAP = 2 * PASSAGE_STRIDE

SIMILARITIES_PER_STEP = 2**19
CANDIDATES_PER_STEP = 1024
TERM_SLOTS = 2048

_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "word": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<item_id bigint, overlap double, has_answer boolean, word bigint>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    A passage is a candidate if its cosine similarity with an item passage is above ``min_cosine``
    in a ``rank``-dimensional latent space, and its projection onto that passage is at least
    ``min_reach`` times that passage's norm. The projection check excludes passages that share only
    one word. Any region with ``min_words`` consecutive words of the item is also a candidate,
    regardless of similarity.

    A candidate is a leak if its longest common subsequence with the item covers at least the
    ``copied`` fraction of the item's words or, when the answer is present, at least the
    ``reworded`` fraction and ``partial_words`` words. Excerpts, such as those left by line
    deduplication, also count: a contiguous run with ``partial_words`` distinct words that is a
    subsequence of the item. Fewer than ``min_words`` scattered words can match by chance, so a
    shorter item must match exactly, and its answer, if any, must follow within ``MAX_ANSWER_GAP``
    words.

    The benchmark is broadcast in batches of about ``batch_chars`` characters, each with its own
    latent space.
    """

    rank: int = 128
    min_cosine: float = 0.5
    min_reach: float = 0.3
    copied: float = 0.8
    reworded: float = 0.6
    partial_words: int = 10
    min_words: int = 8
    batch_chars: int = 500_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a benchmark item that it leaks.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last few words. The result has ``doc_id``, ``item_id``, ``overlap`` (the fraction of the item's
    words found in order), ``has_answer`` and ``word`` (the approximate word offset of the match).

    Matching ignores case and punctuation. Null texts never match, null ids are preserved, items
    are deduplicated, and other columns are ignored. The result is empty if either input is empty.
    Items with no words, or with one word and no answer, have no word sequence to match and are
    skipped; a warning reports how many.
    """
    return _find_keyed_leaks(docs, benchmark, rules).drop(*DOC_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that leak a benchmark item, leaving the input columns unchanged."""
    contaminated_keys = (
        _find_keyed_leaks(docs, benchmark, rules).select(*DOC_KEY).distinct()
    )
    return unpack_rows(pack_rows(docs).join(contaminated_keys, DOC_KEY, "left_anti"))


class ItemBatch:
    """A batch of benchmark items encoded as term ids, with a vocabulary built from their words.

    Term ids start at 1. Out-of-vocabulary words cannot contribute to a match, so they all map to 0.
    """

    def __init__(self, items: Sequence[Row], rules: LeakRules):
        self.rules = rules
        texts, answers = (
            pa.array([item[i] for item in items], pa.string()) for i in (1, 2)
        )
        tokens = normalize_words(Words.of(pa.concat_arrays([texts, answers])).spellings)
        self.vocabulary = pc.unique(pa.concat_arrays([pa.array([""]), tokens]))
        self.term_type = np.min_scalar_type(max(len(self.vocabulary), 256))

        terms, offsets = self.encode(texts)
        answer_terms, answer_offsets = self.encode(answers)
        spans = np.diff(offsets) + np.diff(answer_offsets)
        valid_indices = np.flatnonzero((np.diff(offsets) > 0) & (spans > 1))
        if num_skipped := len(items) - len(valid_indices):
            warnings.warn(
                f"Skipped {num_skipped} benchmark items: no words, or one and no answer"
            )
        self.ids = [items[i][0] for i in valid_indices]
        self.terms = [
            terms[offsets[i] : offsets[i + 1]].tolist() for i in valid_indices
        ]
        self.answers = [
            answer_terms[answer_offsets[i] : answer_offsets[i + 1]].tolist()
            or item_terms[-FALLBACK_ANSWER_WORDS:]
            for i, item_terms in zip(valid_indices, self.terms)
        ]
        lengths = np.diff(offsets)[valid_indices]
        self._flat = terms[concat_ranges(offsets[valid_indices], lengths)]
        self._offsets = lengths_to_offsets(lengths)
        self.passages = Passages.of(self._flat, self._offsets)
        self.spans = spans[valid_indices]
        min_overlap = np.minimum(rules.reworded * lengths, rules.partial_words)
        self._needed = np.minimum(np.maximum(min_overlap, rules.min_words), lengths)
        self._places = [build_position_masks(item_terms) for item_terms in self.terms]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of term ids, dropping punctuation-only tokens."""
        words = Words.of(texts)
        normalized = normalize_words(words.spellings)
        term_ids = (
            pc.index_in(normalized, self.vocabulary)
            .fill_null(0)
            .to_numpy()
            .astype(self.term_type)
        )
        is_word = (value_lengths(normalized) > 0)[words.codes]
        return (
            term_ids[words.codes[is_word]],
            lengths_to_offsets(is_word)[words.offsets],
        )

    def run_indexes(self) -> list[NgramIndex]:
        """Build the items' n-gram indexes. Every verbatim leak contains an indexed n-gram."""
        max_size = max(min(self.rules.min_words, self.rules.partial_words), 1)
        sizes = np.minimum(np.diff(self._offsets), max_size)
        return [
            NgramIndex(self._flat, self._offsets, np.flatnonzero(sizes == size), size)
            for size in np.unique(sizes).tolist()
        ]

    def may_match(
        self,
        item_indices: np.ndarray,
        terms: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check whether each region of ``terms`` has enough of its item's words, in any order.

        This count is an upper bound on the LCS length and is much cheaper to compute.
        """
        row_offsets = TERM_SLOTS * np.arange(len(item_indices))
        lengths = np.diff(self._offsets)[item_indices]
        region_terms = terms[concat_ranges(starts, ends - starts)]
        item_positions = concat_ranges(self._offsets[item_indices], lengths)
        is_present = np.zeros(TERM_SLOTS * len(item_indices), bool)
        is_present[row_offsets.repeat(ends - starts) + region_terms % TERM_SLOTS] = True
        is_found = is_present[
            row_offsets.repeat(lengths) + self._flat[item_positions] % TERM_SLOTS
        ]
        return (
            list_sums(is_found, lengths_to_offsets(lengths))
            >= self._needed[item_indices]
        )

    def verify(self, item_idx: int, region: list[int], word_offset: int) -> dict | None:
        """Return a match if the region around ``word_offset`` leaks the item, otherwise None."""
        rules = self.rules
        length = len(self.terms[item_idx])
        if length < rules.min_words:
            return (
                self._match(item_idx, 1.0, True, word_offset)
                if self._stands_whole(item_idx, region)
                else None
            )
        answer = self.answers[item_idx]
        position_masks = self._places[item_idx]
        num_matched = lcs_length(position_masks, length, region)
        if self._needed[item_idx] <= num_matched < length:
            # Frequent words match by chance across a region, so limit the match to a sliding window.
            width = round(MAX_SPREAD * length)
            step = length // 8 + 1
            windows = (region[i : i + width] for i in range(0, len(region), step))
            num_matched = max(
                lcs_length(position_masks, length, window) for window in windows
            )
        if num_matched < self._needed[item_idx]:
            return None
        has_answer = bool(_find_occurrences(answer, region))
        is_leak = (
            num_matched >= rules.copied * length
            or (
                has_answer
                and num_matched >= max(rules.reworded * length, rules.partial_words)
            )
            or max_ordered_run_terms(position_masks, region) >= rules.partial_words
        )
        return (
            self._match(item_idx, num_matched / length, has_answer, word_offset)
            if is_leak
            else None
        )

    def _stands_whole(self, item_idx: int, region: list[int]) -> bool:
        item_terms = self.terms[item_idx]
        item_ends = [
            start + len(item_terms) for start in _find_occurrences(item_terms, region)
        ]
        if self.spans[item_idx] == len(item_terms):
            return bool(item_ends)
        answer_starts = _find_occurrences(self.answers[item_idx], region)
        return any(
            0 <= start - end <= MAX_ANSWER_GAP
            for end in item_ends
            for start in answer_starts
        )

    def _match(
        self, item_idx: int, overlap: float, has_answer: bool, word_offset: int
    ) -> dict:
        return dict(
            zip(
                _MATCH_ARROW_TYPE.names,
                (self.ids[item_idx], overlap, has_answer, max(word_offset, 0)),
            )
        )


class LeakSearch:
    """Searches texts for a batch of items using n-gram lookup and latent-space similarity."""

    def __init__(self, items: ItemBatch, term_vectors: np.ndarray):
        self.items = items
        self.term_vectors = term_vectors
        self._runs = items.run_indexes()
        query_vectors = items.passages.times(term_vectors)
        self._lengths = np.linalg.norm(query_vectors, axis=1).clip(1e-12)
        self._directions = np.ascontiguousarray(
            (query_vectors / self._lengths[:, None]).T
        )

    def matches(self, terms: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Return the best match per leaked item for each text."""
        best_matches: list[dict[int, dict]] = [{} for _ in offsets[1:]]
        for text_indices, item_indices, word_offsets in self._candidates(
            terms, offsets
        ):
            relative_bounds = [
                word_offsets - 2 * PASSAGE_STRIDE,
                word_offsets + self.items.spans[item_indices] + 2 * PASSAGE_STRIDE,
            ]
            bounds = (offsets[text_indices] + relative_bounds).clip(
                offsets[text_indices], offsets[text_indices + 1]
            )
            candidates = np.column_stack(
                [text_indices, item_indices, word_offsets, *bounds]
            )
            filtered_candidates = candidates[
                self.items.may_match(item_indices, terms, *bounds)
            ]
            for (
                text_idx,
                item_idx,
                word_offset,
                start,
                end,
            ) in filtered_candidates.tolist():
                best_overlap = (
                    best_matches[text_idx].get(item_idx, {}).get("overlap", 0)
                )
                if best_overlap < 1:
                    match = self.items.verify(
                        item_idx, terms[start:end].tolist(), word_offset
                    )
                    if match and match["overlap"] > best_overlap:
                        best_matches[text_idx][item_idx] = match
        return [list(by_item.values()) for by_item in best_matches]

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Sequence[np.ndarray]]:
        """Yield candidate batches as (text indices, item indices, approximate start offsets)."""
        for ngram_index in self._runs:
            yield from ngram_index.hits(terms, offsets, CANDIDATES_PER_STEP)
        passages = Passages.of(terms, offsets)
        queries = self.items.passages
        for passage_indices, query_indices in self._similar(
            passages.times(self.term_vectors)
        ):
            word_offsets = (
                passages.word_offsets[passage_indices]
                - queries.word_offsets[query_indices]
            )
            yield passages.text_numbers[passage_indices], queries.text_numbers[
                query_indices
            ], word_offsets

    def _similar(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rules = self.items.rules
        batch_size = SIMILARITIES_PER_STEP // len(self._lengths) + 1
        thresholds = rules.min_cosine * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for start in range(0, len(vectors), batch_size):
            projections = vectors[start : start + batch_size] @ self._directions
            flat_indices = np.flatnonzero(
                projections > thresholds[start : start + batch_size, None]
            )
            passage_indices, query_indices = np.divmod(
                flat_indices, projections.shape[1]
            )
            candidates = np.flatnonzero(
                projections[passage_indices, query_indices]
                >= rules.min_reach * self._lengths[query_indices]
            )
            for chunk in np.split(
                candidates,
                range(CANDIDATES_PER_STEP, len(candidates), CANDIDATES_PER_STEP),
            ):
                yield start + passage_indices[chunk], query_indices[chunk]


def build_position_masks(terms: Iterable[int]) -> dict[int, int]:
    """Map each term to a bitmask of its positions in the sequence."""
    masks: dict[int, int] = {}
    for position, term in enumerate(terms):
        masks[term] = masks.get(term, 0) | 1 << position
    return masks


def lcs_length(
    position_masks: dict[int, int], length: int, terms: Iterable[int]
) -> int:
    """Return the longest common subsequence length, using bit-parallel DP (Hyyrö, 2004)."""
    unmatched = full_mask = (1 << length) - 1
    for term_mask in filter(None, map(position_masks.get, terms)):
        matched = unmatched & term_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return length - unmatched.bit_count()


def max_ordered_run_terms(position_masks: dict[int, int], terms: Sequence[int]) -> int:
    """Return the maximum number of distinct terms in a matching contiguous run of ``terms``.

    A run matches if it is a subsequence of the sequence encoded by ``position_masks``.
    """
    max_distinct = 0
    for start in (i for i, term in enumerate(terms) if term in position_masks):
        end, allowed_mask = start, -1
        while end < len(terms) and (
            match_mask := position_masks.get(terms[end], 0) & allowed_mask
        ):
            end = end + 1
            allowed_mask = -2 * (match_mask & -match_mask)
        if end - start > max_distinct:
            max_distinct = max(max_distinct, len(set(terms[start:end])))
    return max_distinct


def _find_occurrences(pattern: list[int], region: list[int]) -> list[int]:
    return [i for i in range(len(region)) if region[i : i + len(pattern)] == pattern]


def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts = docs.select(*key_columns(), doc_id(), "text")
    empty_df = texts.limit(0).withColumn("matches", lit(None).cast(_MATCHES_SCHEMA))
    match_dfs = [
        _find_matches(texts, items)
        for items in _iter_item_batches(benchmark, rules)
        if items.ids
    ]
    return union_all([empty_df, *match_dfs]).select(
        *DOC_KEY, "doc_id", inline("matches")
    )


def _iter_item_batches(benchmark: DataFrame, rules: LeakRules) -> Iterator[ItemBatch]:
    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    columns = col("item_id").cast("bigint"), valid_utf8_text(), make_valid_utf8(answer)
    items = benchmark.select(*columns).toDF("item_id", "text", "answer").distinct()
    batch, num_chars = [], 0
    for item in items.orderBy(*items.columns).toLocalIterator(prefetchPartitions=True):
        batch.append(item)
        num_chars += len(item.text) + len(item.answer or "")
        if num_chars >= rules.batch_chars:
            yield ItemBatch(batch, rules)
            batch, num_chars = [], 0
    yield ItemBatch(batch, rules)


def _find_matches(texts: DataFrame, items: ItemBatch) -> DataFrame:
    """Match texts against an item batch, tokenizing once for both the SVD passes and the search."""
    spark = texts.sparkSession
    term_type = items.term_type
    get_items = cache_per_worker(spark, lambda: items)

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*get_items().encode(batch))]

    corpus = saved(
        with_computed_columns(
            texts, [valid_utf8_text()], encode_batch, "terms binary", drop=["text"]
        )
    )
    term_vectors = fit_term_vectors(
        corpus, items.passages, len(items.vocabulary), items.rules.rank
    )
    get_searcher = cache_per_worker(spark, lambda: LeakSearch(items, term_vectors))

    def search_batch(terms: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                get_searcher().matches(*decode_term_lists(terms, term_type)),
                pa.list_(_MATCH_ARROW_TYPE),
            )
        ]

    schema = f"matches {_MATCHES_SCHEMA}"
    return with_computed_columns(
        corpus, [col("terms")], search_batch, schema, ["terms"], SLICE_BYTES
    )
