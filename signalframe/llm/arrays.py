"""Ragged arrays and hashing in numpy, for the work inside one task.

A ragged array is a flat array of values with ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers. Different inputs always give different outputs."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_MIX_LAST_SHIFT)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of consecutive integers, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or booleans; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def value_lengths(column: pa.Array) -> np.ndarray:
    """The bytes of each string, or the elements of each list; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as a ragged array of bytes, without a copy."""
    plain = column.cast(pa.binary())
    _, bounds, data = plain.buffers()
    offsets = np.frombuffer(bounds, np.int32, len(plain) + 1, 4 * plain.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each list as the bytes that its values take up."""
    bounds = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each two ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def to_python_bytes(column: pa.Array) -> np.ndarray:
    """Strings or binaries as Python ``bytes``; empty for null."""
    return column.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_python_strings(column: pa.Array) -> list[str]:
    """Strings as Python ``str``: empty for null, with U+FFFD for bytes that are not UTF-8."""
    return [value.decode(errors="replace") for value in to_python_bytes(column)]
