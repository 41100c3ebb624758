"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's bytes yields the same two tokens. Each prefix of a piece
therefore has one valid last token: the suffix token compatible with the last token of the remaining
prefix. The prefix table stores these tokens. It is filled left to right, and backtracking through
it yields the ids. No entry depends on later bytes, so appending only adds entries, and an edit
recomputes only up to the end of the affected pieces.

Ids match ``tiktoken``'s ``encode_ordinary``, except next to a letter that is too new for that
library's Unicode tables. Rows are encoded independently, without a shuffle: duplicate rows and
null ids pass through, as do other columns unless an output column replaces them.
"""

import base64
import math
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.llm.arrays import (
    to_list_array,
    concat_lists,
    value_lengths,
    lengths_to_offsets,
    to_python_bytes,
    to_python_strings,
)
from signalframe.llm.documents import text_or_empty
from signalframe.llm.tasks import cache_per_worker, with_computed_columns
from signalframe.llm.words import WordCache

# GPT-2 pre-tokenization pattern. Splits text into pieces; merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Just below the size at which a dict would double its hash table again.
CACHED_PAIRS = 170_000
SLICE_LENGTH = 1024**2


class PrefixBpe:
    """A byte-level BPE tokenizer whose token ids are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        bytes_by_id = {token: token_bytes for token_bytes, token in ranks.items()}
        self.spellings = [
            bytes_by_id.get(token) for token in range(max(bytes_by_id) + 1)
        ]
        self._pattern = regex.compile(pattern)
        self._lengths = [len(token_bytes or b"") for token_bytes in self.spellings]

        def find_longest_suffix(data: bytes) -> int | None:
            return next(
                (ranks[data[i:]] for i in range(len(data)) if data[i:] in ranks), None
            )

        prefixes = {
            token_bytes[: i + 1]
            for token_bytes in ranks
            for i in range(len(token_bytes))
        }
        self._longest_ending = {
            prefix: find_longest_suffix(prefix) for prefix in prefixes
        }
        self._next_shorter = [
            find_longest_suffix((token_bytes or b"")[1:])
            for token_bytes in self.spellings
        ]
        self._max_length = max(self._lengths)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token, token_bytes in sorted(bytes_by_id.items()):
            if len(token_bytes) > 1:
                self._learn_merge(token, token_bytes, ranks)
        self._start_caches()

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "PrefixBpe":
        """Load a rank file with one base64-encoded token and its id per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        """Exclude process-local caches from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_cached")
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self._start_caches()

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Return the token ids of each text, reusing cached encodings for repeated pieces."""
        pieces = pa.array(map(self._pattern.findall, texts), pa.list_(pa.string()))
        dict_encoded = pieces.flatten().dictionary_encode()
        ids = self._cached_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_lists(ids, pieces.offsets.to_numpy()).cast(pa.list_(pa.int32()))

    def table(self, text: str) -> list[int]:
        """Build the prefix table: for each byte, the last token of the piece prefix ending there."""
        return self.edited_table("", [], 0, 0, text)

    def edited_table(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the prefix table after replacing characters ``[start:end]`` with ``replacement``.

        A piece that starts at an existing piece boundary reuses the entries for its unchanged
        prefix, so only the pieces around the edit are recomputed.
        """
        old_sizes = [len(piece.encode()) for piece in self._pattern.findall(text)]
        old_size_by_offset = dict(zip(accumulate(old_sizes, initial=0), old_sizes))
        edit_start_byte = len(text[:start].encode())
        edit_end_byte = edit_start_byte + len(replacement.encode())
        size_delta = edit_end_byte - len(text[:end].encode())
        pieces = self._pattern.findall(text[:start] + replacement + text[end:])
        new_table: list[int] = []
        for piece in map(str.encode, pieces):
            offset = len(new_table)
            if offset < edit_end_byte:
                old_offset = offset
                num_unchanged = max(edit_start_byte - offset, 0)
            else:
                old_offset = offset - size_delta
                num_unchanged = len(piece)
            num_reused = min(
                old_size_by_offset.get(old_offset, 0), num_unchanged, len(piece)
            )
            new_table += self.extend(table[old_offset : old_offset + num_reused], piece)
        return new_table

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial prefix table in place to cover all of ``piece``."""
        get_longest_suffix = self._longest_ending.get
        next_shorter = self._next_shorter
        lengths = self._lengths
        is_compatible = self._cached_stay_apart
        vocab_size = len(self.spellings)
        start = max(len(table) - self._max_length, 0)
        for end in range(len(table) + 1, len(piece) + 1):
            while (token := get_longest_suffix(piece[start:end])) is None:
                start += 1
            while (split := end - lengths[token]) and not is_compatible[
                table[split - 1] * vocab_size + token
            ]:
                token = next_shorter[token]
            table.append(token)
        return table

    def ids_of(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to recover the token ids of its text or piece."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= self._lengths[ids[-1]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same pair.

        Undoes their merges in reverse rank order. The pair is compatible unless, at some stage, the
        tokens at the boundary would have merged before that stage ended. Ties merge left to right.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if right in self._halves and (right >= left or left not in self._halves):
                rank_limit = right + 1
                right = self._halves[right][0]
            elif left in self._halves:
                rank_limit, left = left, self._halves[left][1]
            else:
                return True
        return False

    def _learn_merge(
        self, token: int, token_bytes: bytes, ranks: dict[bytes, int]
    ) -> None:
        """Find and record the pair of earlier tokens that merges into ``token``."""
        for split in range(1, len(token_bytes)):
            pair = ranks.get(token_bytes[:split], token), ranks.get(
                token_bytes[split:], token
            )
            both_reachable = all(
                part in self._halves or self._lengths[part] == 1 for part in pair
            )
            if both_reachable and self._stay_apart(*pair):
                self._halves[token], self._merged[pair] = pair, token
                return
        raise ValueError(f"token {token} is not a merge of two earlier tokens")

    def _start_caches(self) -> None:
        self._cached_stay_apart = _PairCache(self._stay_apart, len(self.spellings))
        self._cached_ids = WordCache(self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, counts = [], []
        for piece in to_python_bytes(pieces):
            ids += (piece_ids := self.ids_of(self.extend([], piece)))
            counts.append(len(piece_ids))
        return to_list_array(
            np.array(ids, np.min_scalar_type(len(self.spellings))),
            lengths_to_offsets(counts),
        )


class _PairCache(dict):
    """A cache for a token-pair predicate, keyed by ``left * size + right`` and cleared when full.

    An entry with a single integer key uses a third of the memory of an ``lru_cache`` entry.
    """

    def __init__(self, predicate: Callable[[int, int], bool], size: int):
        self._test, self._size = predicate, size

    def __missing__(self, key: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[key] = result = self._test(*divmod(key, self._size))
        return result


def encode_texts(docs: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Replace ``text`` with its token ``ids``. Null or empty text yields an empty array."""
    get_bpe = cache_per_worker(docs.sparkSession, lambda: bpe)

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [get_bpe().encode(to_python_strings(texts))]

    return with_computed_columns(
        docs, [text_or_empty()], encode, "ids array<int>", ["text"], SLICE_LENGTH
    )


def decode_ids(rows: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if any id is null or unknown."""
    vocabulary = bpe.spellings
    get_vocabulary = cache_per_worker(
        rows.sparkSession, lambda: pa.array(vocabulary, pa.binary())
    )

    def decode(ids: pa.Array) -> list[pa.Array]:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            tokens, mask=(tokens < 0) | (tokens >= len(get_vocabulary()))
        )
        offsets = lengths_to_offsets(value_lengths(ids))
        decoded = pc.binary_join(
            to_list_array(get_vocabulary().take(masked_ids), offsets), b""
        )
        return [pc.if_else(ids.is_valid(), decoded, None)]

    return with_computed_columns(
        rows, [col("ids")], decode, "decoded binary", length=SLICE_LENGTH
    )


def with_prefix_tables(docs: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Add ``ids`` and ``last_tokens``, the per-byte prefix table required by ``apply_edits``."""
    get_bpe = cache_per_worker(docs.sparkSession, lambda: bpe)

    def build_tables(texts: pa.Array) -> list[pa.Array]:
        tables = [get_bpe().table(text) for text in to_python_strings(texts)]
        return [
            _to_int_list_array(tables),
            _to_int_list_array(map(get_bpe().ids_of, tables)),
        ]

    ddl = "last_tokens array<int>, ids array<int>"
    return with_computed_columns(
        docs, [text_or_empty()], build_tables, ddl, length=SLICE_LENGTH
    )


def apply_edits(rows: DataFrame, bpe: PrefixBpe) -> DataFrame:
    """Apply text edits and incrementally update ``last_tokens`` and ``ids``.

    Replaces the characters in ``[edit_start, edit_end)`` with ``replacement``. Offsets are
    zero-based and clamped to the text. A null start appends, a null end inserts and a null
    replacement deletes. A prefix table is rebuilt if it is null or does not match the byte length
    of its text.
    """
    get_bpe = cache_per_worker(rows.sparkSession, lambda: bpe)

    def edit_batch(
        texts: pa.Array, replacements: pa.Array, *other_columns: pa.Array
    ) -> list[pa.Array]:
        edited_texts, tables = [], []
        text_columns = to_python_strings(texts), to_python_strings(replacements)
        for text, replacement, table, start, end in zip(
            *text_columns, *(c.to_pylist() for c in other_columns)
        ):
            start = len(text) if start is None else min(max(start, 0), len(text))
            end = min(max(end or 0, start), len(text))
            if table is None or len(table) != len(text.encode()):
                table = get_bpe().table(text)
            edited_texts.append(text[:start] + replacement + text[end:])
            tables.append(get_bpe().edited_table(text, table, start, end, replacement))
        ids = _to_int_list_array(map(get_bpe().ids_of, tables))
        return [pa.array(edited_texts, pa.string()), _to_int_list_array(tables), ids]

    input_columns = ["replacement", "last_tokens", "edit_start", "edit_end"]
    ddl = "text string, last_tokens array<int>, ids array<int>"
    return with_computed_columns(
        rows,
        [text_or_empty(), *map(col, input_columns)],
        edit_batch,
        ddl,
        input_columns,
        SLICE_LENGTH,
    )


def _to_int_list_array(lists: Iterable[Sequence[int]]) -> pa.Array:
    arrays = [np.asarray(values, np.int32) for values in lists]
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(values) for values in arrays])
    )
