"""Test hash sorting and lookup against NumPy's general-purpose routines, including on skewed keys."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vacancylake.llm.sorted_hashes import SortedHashIndex, distinct, sort_with_indices

NUMBERS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-40, 40)
    | st.sampled_from([-(2**63), 2**63 - 1])
)


def assert_lookup_matches(indexed_keys, query_keys):
    expected = np.maximum(
        np.searchsorted(indexed_keys, query_keys, side="right") - 1, 0
    )
    assert np.array_equal(SortedHashIndex(indexed_keys).places(query_keys), expected)


@settings(database=None, deadline=None)
@given(st.lists(NUMBERS))
def test_sort_and_distinct_match_numpy_stable_sort_and_unique(numbers):
    keys = np.array(numbers, np.int64)
    assert np.array_equal(
        sort_with_indices(keys), [np.sort(keys), np.argsort(keys, kind="stable")]
    )
    assert all(
        map(np.array_equal, distinct(keys), np.unique(keys, return_inverse=True))
    )
    assert keys.tolist() == numbers


@settings(database=None, deadline=None)
@given(st.lists(NUMBERS, min_size=1), st.lists(NUMBERS))
def test_lookup_matches_searchsorted_for_present_and_missing_keys(
    indexed_keys, extra_keys
):
    assert_lookup_matches(
        np.unique(np.array(indexed_keys, np.int64)),
        np.array(indexed_keys + extra_keys, np.int64),
    )


@pytest.mark.parametrize("crowd", [0, 5000])
def test_lookup_in_large_index_with_uniform_and_skewed_keys(crowd):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    indexed_keys = np.unique(np.append(hashes, 3 * np.arange(crowd)))
    assert_lookup_matches(
        indexed_keys, np.concatenate([indexed_keys - 1, indexed_keys, indexed_keys + 1])
    )
