"""Test the shared word splitting, batching and varint helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.texts import Words, sizes_to_offsets, flat_bytes, batch_slices
from tallyline.llm.varints import pack, unpack


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85abé", max_size=12), min_size=1, max_size=6)
)
def test_splits_words_in_sliced_arrow_array(texts):
    words = Words.of(pa.array([b"left out", *(text.encode() for text in texts)])[1:])
    flat_words = words.distinct.take(words.slots).to_pylist()
    assert [flat_words[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        text.encode().split() for text in texts
    ]


def test_batch_slices_cover_input_and_isolate_oversized_items():
    assert list(batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert not list(batch_slices(np.array([]), 5))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | st.integers(126, 129), max_size=4),
        max_size=5,
    )
)
def test_varints_round_trip(groups):
    values = np.array([value for group in groups for value in group], np.int64)
    packed = pack(values, sizes_to_offsets([len(group) for group in groups]))
    assert [
        unpack(flat_bytes(packed[i : i + 1])[0]).tolist() for i in range(len(groups))
    ] == groups
