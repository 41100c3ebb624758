"""Cross-document substring deduplication, with a count-min sketch as a prefilter.

Documents are hash-partitioned into *blocks* and word windows into *stripes*, both of bounded size.
Blocks and stripes exchange two rounds of messages:

1. Each block counts its windows in a sparse count-min sketch. Each stripe merges its slice of all
   the sketches and tells every block which of the counters it incremented reached two. Counters
   never underestimate, so no repeated window is missed.
2. Each block sends its candidate duplicate windows, each with the block's smallest ``doc_id`` that
   contains it. Each stripe groups the candidates by fingerprint and flags those that also occur in
   an earlier document.

The sketch width scales with the corpus, and the sketch is never collected or broadcast. A block
sends each distinct window only once, so a passage found in every document cannot overload its
stripe. Windows are identified by their stripe and 96 additional hash bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from signalframe.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    list_sums,
    mix64,
    lengths_to_offsets,
    is_run_start,
    to_python_bytes,
    concat_ranges,
)
from signalframe.llm.documents import MAX_DOC_ID, doc_id, text_or_empty
from signalframe.llm.shuffles import repartition_by_group, compute_group_count
from signalframe.llm.words import WHITE_SPACE, Words

WINDOW_WORDS = 13

# Prose has about one window per six bytes, so each sketch row is a quarter full and about one in
# twenty unique windows is a false positive in both rows.
SKETCH_DEPTH = 2
COUNTERS_PER_BYTE = 2 / 3

# Counters saturate at this value, since they only need to distinguish unique from repeated windows.
MIN_REPEAT_COUNT = 2

# Size of each block's counter lookup table. Collisions in this table can only increase the
# estimates.
FOLDED_COUNTERS = 2**25

_SKETCHES_SCHEMA = "block int, stripe int, gaps binary, counts binary"
_CANDIDATES_SCHEMA = "block int, stripe int, heads binary, tails binary, owners binary"
_RESPONSES_SCHEMA = "block int, stripe int, bits binary, bit_count bigint"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint"


@dataclass(frozen=True)
class SketchLayout:
    """Window length and sketch shape: ``SKETCH_DEPTH`` rows of ``width`` counters per stripe."""

    window_words: int
    stripes: int
    width: int


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = 4 * 1024**2,
    stripe_bytes: int = 16 * 1024**2,
    counters_per_byte: float = COUNTERS_PER_BYTE,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words`` and ``n_removed``.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words``
    words that also occurs in a document with a smaller ``doc_id``. Repeats within a document, or
    between rows with the same id, are therefore kept. Null ids sort last and null text is treated
    as empty. Other columns are ignored, and empty input gives empty output. The three sizing
    parameters affect memory use and shuffle volume, never the result.
    """
    spark = docs.sparkSession
    texts_df = docs.select(doc_id(), text_or_empty().alias("text"))
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    stripe_count = compute_group_count(spark, total_bytes, stripe_bytes)
    layout = SketchLayout(
        window_words,
        stripe_count,
        max(math.ceil(total_bytes * counters_per_byte / stripe_count), 1),
    )
    block_id = pmod(
        xxhash64("doc_id", "text"),
        lit(compute_group_count(spark, total_bytes, block_bytes)),
    )

    def group_by_block() -> GroupedData:
        """Group texts by block. All three passes reuse this exchange, so texts shuffle only once."""
        return _repartition_and_group(
            texts_df.withColumn("block", block_id.cast("int")), "block"
        )

    def build_sketch(rows: pa.Table) -> pa.Table:
        return DocumentBlock(rows, layout).sketch()

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return DocumentBlock(rows, layout).claims(_decode_responses(estimates))

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        is_verdict = responses["is_verdict"].to_numpy()
        estimates = responses.filter(~is_verdict)
        duplicate_flags = responses.filter(is_verdict)
        return DocumentBlock(rows, layout).cleaned(
            _decode_responses(estimates), _decode_responses(duplicate_flags)
        )

    sketches_df = group_by_block().applyInArrow(build_sketch, _SKETCHES_SCHEMA)
    estimates_df = _repartition_and_group(sketches_df, "stripe").applyInArrow(
        lambda rows: _merge_sketches(rows, layout), _RESPONSES_SCHEMA
    )
    candidates_df = (
        group_by_block()
        .cogroup(_repartition_and_group(estimates_df, "block"))
        .applyInArrow(find_candidates, _CANDIDATES_SCHEMA)
    )
    duplicate_flags_df = _repartition_and_group(candidates_df, "stripe").applyInArrow(
        _flag_duplicate_candidates, _RESPONSES_SCHEMA
    )
    responses_df = estimates_df.withColumn("is_verdict", lit(False)).unionByName(
        duplicate_flags_df.withColumn("is_verdict", lit(True))
    )
    return (
        group_by_block()
        .cogroup(_repartition_and_group(responses_df, "block"))
        .applyInArrow(remove_duplicates, _CLEANED_SCHEMA)
    )


class DocumentBlock:
    """The hashed word windows of one block of documents.

    Messages list counters and windows in sorted order, so both they and their response bitmaps are
    independent of the order in which a task, or its retry, receives the rows.
    """

    def __init__(self, rows: pa.Table, layout: SketchLayout):
        self.rows, self.layout = rows, layout
        self.texts = rows["text"].combine_chunks()
        self.words = Words.of(self.texts)
        window_counts = np.maximum(self.words.counts - layout.window_words + 1, 0)
        self.starts = concat_ranges(self.words.offsets[:-1], window_counts)
        self.owners = (
            rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy().repeat(window_counts)
        )

        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_python_bytes(self.words.spellings))
        )
        self.heads, secondary_hashes = (
            _window_hashes(digest_half[self.words.codes], layout.window_words)[
                self.starts
            ]
            for digest_half in np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        self.tails = secondary_hashes.astype("<u4")
        self.stripes = (secondary_hashes >> np.uint64(32)).astype(
            np.int64
        ) % layout.stripes

    def sketch(self) -> pa.Table:
        """Return this block's sparse sketch per stripe: delta-encoded counter indices and counts."""
        counters, counts = np.unique(self._counters(), return_counts=True)
        stripes, indices = np.divmod(counters, SKETCH_DEPTH * self.layout.width)
        slices = _stripe_slices(stripes)
        return self._messages(
            slices,
            gaps=[
                _compress_ints(np.diff(indices[span], prepend=0), "<u4")
                for span in slices.values()
            ],
            counts=[
                _compress_ints(counts[span].clip(max=MIN_REPEAT_COUNT), "u1")
                for span in slices.values()
            ],
        )

    def claims(self, is_saturated: np.ndarray) -> pa.Table:
        """Return the distinct candidate windows per stripe, each with its smallest ``doc_id``."""
        candidates, is_first = self._suspects(is_saturated)
        distinct_candidates = candidates[is_first]
        slices = _stripe_slices(self.stripes[distinct_candidates])
        return self._messages(
            slices,
            heads=[
                self.heads[distinct_candidates[span]].tobytes()
                for span in slices.values()
            ],
            tails=[
                self.tails[distinct_candidates[span]].tobytes()
                for span in slices.values()
            ],
            owners=[
                _compress_ints(self.owners[distinct_candidates[span]], "<i8")
                for span in slices.values()
            ],
        )

    def cleaned(self, is_saturated: np.ndarray, is_duplicate: np.ndarray) -> pa.Table:
        """Remove windows that occur in an earlier document, in this block or any other."""
        candidates, is_first = self._suspects(is_saturated)
        group_ids = np.cumsum(is_first) - 1
        doc_ids = self.owners[candidates]
        duplicate_starts = self.starts[
            candidates[
                is_duplicate[group_ids] | (doc_ids > doc_ids[is_first][group_ids])
            ]
        ]
        coverage_deltas = np.zeros(len(self.words.codes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.layout.window_words] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "text": _remove_words(self.texts, self.words.offsets, is_removed),
                "n_words": self.words.counts,
                "n_removed": list_sums(is_removed, self.words.offsets),
            }
        )

    def _counters(self) -> np.ndarray:
        """Return each window's counter index in each sketch row, numbered across all stripes."""
        row = np.arange(SKETCH_DEPTH)[:, None]
        width = self.layout.width
        columns = mix64(self.heads + row.astype(np.uint64)) % np.uint64(width)
        return (self.stripes * SKETCH_DEPTH + row) * width + columns.astype(np.int64)

    def _suspects(self, is_saturated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate window indices grouped by fingerprint, and a first-in-group mask."""
        counters = self._counters()
        sorted_counters = np.sort(counters, axis=None)
        is_slot_saturated = np.zeros(FOLDED_COUNTERS, bool)
        is_slot_saturated[
            sorted_counters[is_run_start(sorted_counters)][is_saturated]
            % FOLDED_COUNTERS
        ] = True
        candidates = np.flatnonzero(
            is_slot_saturated[counters % FOLDED_COUNTERS].all(axis=0)
        )
        window_key = self.tails, self.heads, self.stripes
        candidates = candidates[
            np.lexsort([field[candidates] for field in (self.owners, *window_key)])
        ]
        return candidates, is_run_start(*[field[candidates] for field in window_key])

    def _messages(self, slices: dict[int, slice], **payloads: list[bytes]) -> pa.Table:
        columns = {
            name: pa.array(values, pa.binary()) for name, values in payloads.items()
        }
        block_ids = pa.repeat(self.rows["block"][0], len(slices))
        return pa.table(
            {
                "block": block_ids,
                "stripe": pa.array(list(slices), pa.int32()),
                **columns,
            }
        )


def _merge_sketches(sketches: pa.Table, layout: SketchLayout) -> pa.Table:
    """Merge all blocks' sketches for one stripe and flag the saturated counters."""
    counters = np.zeros(SKETCH_DEPTH * layout.width, np.uint8)
    indices_by_block = [
        _decompress_ints(deltas, "<u4").cumsum(dtype="u4")
        for deltas in to_python_bytes(sketches["gaps"])
    ]
    for indices, counts in zip(indices_by_block, to_python_bytes(sketches["counts"])):
        counters[indices] = np.minimum(
            counters[indices] + _decompress_ints(counts, "u1"), MIN_REPEAT_COUNT
        )
    return _encode_responses(
        sketches,
        [counters[indices] == MIN_REPEAT_COUNT for indices in indices_by_block],
    )


def _flag_duplicate_candidates(claims: pa.Table) -> pa.Table:
    """Group one stripe's candidates by window and flag those above the smallest ``doc_id``."""
    heads = np.frombuffer(b"".join(to_python_bytes(claims["heads"])), "<u8")
    tails = np.frombuffer(b"".join(to_python_bytes(claims["tails"])), "<u4")
    doc_ids_by_block = [
        _decompress_ints(compressed, "<i8")
        for compressed in to_python_bytes(claims["owners"])
    ]
    order = np.lexsort((tails, heads))
    doc_ids = np.concatenate(doc_ids_by_block)[order]
    is_first = is_run_start(heads[order], tails[order])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[is_first.cumsum() - 1]
    )
    return _encode_responses(
        claims, np.split(is_duplicate, np.cumsum(list(map(len, doc_ids_by_block)))[:-1])
    )


def _window_hashes(word_hashes: np.ndarray, window_words: int) -> np.ndarray:
    """Hash each sliding window by combining the hashes of two shorter windows that cover it."""
    hashes, span = word_hashes, 1
    while span < window_words:
        step = min(span, window_words - span)
        hashes = mix64(hashes[:-step] + np.uint64(span)) + hashes[step:]
        span = span + step
    return hashes


def _remove_words(
    texts: pa.Array, word_offsets: np.ndarray, is_removed: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text."""
    data, text_offsets = flatten_bytes(texts)
    is_whitespace = np.isin(np.arange(256), list(WHITE_SPACE))[data]
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[text_offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    text_ends = text_offsets[1:].repeat(np.diff(word_offsets))
    removed_lengths = (
        np.minimum(np.append(word_starts, len(data))[1:], text_ends) - word_starts
    ) * is_removed
    remaining_bytes = np.delete(data, concat_ranges(word_starts, removed_lengths))
    return to_binary_array(
        remaining_bytes,
        text_offsets - lengths_to_offsets(removed_lengths)[word_offsets],
    ).view(pa.string())


def _repartition_and_group(rows: DataFrame, group_col: str) -> GroupedData:
    return repartition_by_group(rows, group_col).groupBy(group_col)


def _stripe_slices(stripes: np.ndarray) -> dict[int, slice]:
    """Map each stripe id to its slice of the sorted ``stripes`` array."""
    starts = np.flatnonzero(is_run_start(stripes)).tolist()
    return dict(zip(stripes[starts].tolist(), map(slice, starts, [*starts[1:], None])))


def _encode_responses(messages: pa.Table, flags: list[np.ndarray]) -> pa.Table:
    """Encode a bitmap for each message, with one bit per entry, keyed by the sending block."""
    bitmaps = pa.array([np.packbits(bits).tobytes() for bits in flags], pa.binary())
    responses = messages.select(["block", "stripe"]).append_column("bits", bitmaps)
    return responses.append_column("bit_count", pa.array(map(len, flags), pa.int64()))


def _decode_responses(responses: pa.Table) -> np.ndarray:
    """Decode all stripes' responses to one block into a boolean mask in the block's entry order."""
    responses = responses.sort_by("stripe")
    packed, offsets = flatten_bytes(responses["bits"].combine_chunks())
    return (
        np.unpackbits(packed)[
            concat_ranges(8 * offsets[:-1], responses["bit_count"].to_numpy())
        ]
        > 0
    )


def _compress_ints(values: np.ndarray, dtype: str) -> bytes:
    """Byte-shuffle and compress integers, so that their mostly zero high bytes compress well."""
    byte_planes = values.astype(dtype).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def _decompress_ints(compressed: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return np.frombuffer(
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )
