"""Tests for counting in bounded memory."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm.arrays import BoundedCounter


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-5, 5))))
def test_bounded_counter_is_exact_within_capacity_and_never_overcounts(key_batches):
    large_counter = BoundedCounter(capacity=11)
    small_counter = BoundedCounter(capacity=2)
    exact_counts = Counter()
    for keys in key_batches:
        expected = [exact_counts[key] for key in keys]
        assert large_counter.add(np.array(keys, np.int64)).tolist() == expected
        assert all(small_counter.add(np.array(keys, np.int64)) <= expected)
        exact_counts.update(keys)


def test_bounded_counter_retains_most_frequent_and_most_recent_keys():
    counter = BoundedCounter(capacity=1)
    for keys in ([7, 7, 7], [1], [2]):
        counter.add(np.array(keys))
    assert counter.add(np.array([7, 1, 2])).tolist() == [3, 0, 1]
