"""Suffix arrays against Python's own sort."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from txwatch.llm.suffix_array import common_prefix, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.lists(st.sampled_from([97, 98, 255]), max_size=80).map(bytes)))
def test_sorts_all_suffixes(data):
    got = suffix_array(np.frombuffer(data, np.uint8), len(data) + 1)
    assert got.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_common_prefix():
    t = np.frombuffer(b"abcdefghij--abcdefghiX--abcdefghij", np.uint8)
    assert common_prefix(t, np.array([0, 0]), np.array([12, 24]), 10).tolist() == [False, True]
    assert common_prefix(t, np.array([0, 1]), np.array([12, 25]), 9).tolist() == [True, True]
