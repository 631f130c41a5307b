"""Executor side of a broadcast hash join on lists of keys, preserving element positions.

The join has two steps: `lookup_row_indices` maps keys to row indices in the broadcast table, and
`gather_values` maps those indices to values. In between, the lists of indices can be stored
compactly with `encode_varints`.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from geoseason.llm.kernels.batches import sizes_to_offsets

NO_MATCH = -1
# Payload bits per varint byte; the high bit indicates that more bytes follow.
VARINT_PAYLOAD_BITS = 7
VARINT_CONTINUATION_BIT = 1 << VARINT_PAYLOAD_BITS


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into the flattened values, including the end. Nulls are empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def lookup_row_indices(index: pd.Index, keys: pa.Array) -> np.ndarray:
    """Return each key's position in a unique index, or `NO_MATCH` if it is null or missing."""
    encoded_keys = keys.dictionary_encode()
    row_indices = index.get_indexer(
        encoded_keys.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.append(row_indices, NO_MATCH).astype(np.int32)[
        encoded_keys.indices.fill_null(-1).to_numpy()
    ]


def gather_values(
    values: pa.BinaryArray, row_indices: np.ndarray, offsets: np.ndarray
) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated values at `row_indices`, and the list `offsets` as byte offsets."""
    selected = values.take(pa.array(row_indices, mask=row_indices == NO_MATCH))
    _, byte_offsets, data = selected.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32, len(selected) + 1)
    return memoryview(data)[: byte_offsets[-1]], byte_offsets[offsets]


def encode_varints(row_indices: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list's row indices as varints, so that small indices take one byte."""
    unsigned = row_indices - NO_MATCH
    max_bits = int(unsigned.max(initial=1)).bit_length()
    shifted = unsigned[:, None] >> np.arange(
        0, max_bits, VARINT_PAYLOAD_BITS, dtype=np.int32
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    chunks = shifted[byte_mask]
    data = chunks.astype(np.uint8) | (
        (chunks >= VARINT_CONTINUATION_BIT) * np.uint8(VARINT_CONTINUATION_BIT)
    )
    byte_offsets = _varint_offsets(data)[offsets].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded_lists: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into row indices and list offsets."""
    data = np.frombuffer(b"".join(encoded_lists.to_pylist()), np.uint8)
    byte_offsets = _varint_offsets(data)
    byte_positions = np.arange(len(data)) - np.repeat(
        byte_offsets[:-1], np.diff(byte_offsets)
    )
    row_indices = (
        np.add.reduceat(
            (data % VARINT_CONTINUATION_BIT) << (byte_positions * VARINT_PAYLOAD_BITS),
            byte_offsets[:-1],
        )
        + NO_MATCH
    )
    return row_indices, np.searchsorted(
        byte_offsets, sizes_to_offsets(pc.binary_length(encoded_lists).to_numpy())
    )


def _varint_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(data < VARINT_CONTINUATION_BIT) + 1)
