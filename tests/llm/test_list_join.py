import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from geoseason.llm.kernels.batches import sizes_to_offsets
from geoseason.llm.kernels.list_join import (
    NO_MATCH,
    gather_values,
    list_offsets,
    lookup_row_indices,
    encode_varints,
    decode_varints,
)

ROW_NUMBERS = st.integers(NO_MATCH, 2**31 - 2) | st.sampled_from(
    [NO_MATCH, 126, 127, 16_383]
)


@settings(deadline=None)
@given(st.lists(st.lists(ROW_NUMBERS)))
def test_varint_encoding_round_trips(index_lists):
    row_indices = np.fromiter(itertools.chain.from_iterable(index_lists), np.int32)
    offsets = sizes_to_offsets([len(indices) for indices in index_lists])
    decoded_indices, decoded_offsets = decode_varints(
        encode_varints(row_indices, offsets)
    )
    assert (
        decoded_indices.tolist() == row_indices.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


def test_varint_length_grows_with_value():
    row_indices = np.array([NO_MATCH, 126, 127, 16_382, 16_383], np.int32)
    assert list(map(len, encode_varints(row_indices, np.arange(6)).to_pylist())) == [
        1,
        1,
        2,
        2,
        3,
    ]


def test_gather_skips_null_lists_and_null_or_unmatched_keys():
    key_lists = pa.array([[7, None, 5, 6, 7], None, [], [5]])
    row_indices = lookup_row_indices(pd.Index([5, 7]), key_lists.flatten())
    values, offsets = gather_values(
        pa.array([b"five", b"seven"]), row_indices, list_offsets(key_lists)
    )
    assert bytes(values) == b"sevenfivesevenfive" and offsets.tolist() == [
        0,
        14,
        14,
        14,
        18,
    ]
