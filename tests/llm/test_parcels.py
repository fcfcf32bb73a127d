"""Test that integer columns round-trip losslessly through parcel serialization."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vacancylake.llm.parcels import SHARD_BITS, deal, opened, pack, get_shard_ids

INT64_VALUES = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [-(2**63), 0, 2**63 - 1]
)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(INT64_VALUES, INT64_VALUES, st.integers(-300, 70_000)), min_size=1
    ),
    st.integers(1, 200),
)
def test_sorted_wide_narrow_and_constant_columns_round_trip(rows, num_copies):
    hashes, wide_values, narrow_values = np.tile(np.array(rows, np.int64).T, num_copies)
    columns = [
        np.sort(hashes),
        hashes,
        wide_values,
        narrow_values,
        np.zeros_like(narrow_values),
    ]
    assert np.array_equal(pack("any", 0, 0, *columns).columns(), columns)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(INT64_VALUES, INT64_VALUES, st.integers(-300, 70_000))),
        min_size=1,
    ),
    st.integers(1, 50),
)
def test_decodes_parcels_with_mixed_encodings(rows_by_sender, shards):
    batches = [np.array(rows, np.int64).reshape(-1, 3).T for rows in rows_by_sender]
    parcels = [
        parcel
        for sender, columns in enumerate(batches)
        for parcel in deal("any", shards, sender, *columns)
    ]
    expected = np.hstack(
        [columns[:, np.argsort(columns[0], kind="stable")] for columns in batches]
    )
    assert np.array_equal(opened(parcels, "any", 3), expected)


@pytest.mark.parametrize("shards", [1, 7, 64, 1000])
def test_assigns_boundary_keys_to_correct_shards(shards):
    range_starts = (
        np.arange(-(2 ** (SHARD_BITS - 1)), 2 ** (SHARD_BITS - 1)) << 64 - SHARD_BITS
    )
    keys = np.sort(np.append(range_starts, range_starts - 1))
    parcels = list(deal("any", shards, 0, keys))
    assert np.array_equal(opened(parcels, "any", 1), [keys])
    assert [
        parcel.shard for parcel in parcels for _ in range(parcel.size)
    ] == get_shard_ids(keys, shards).tolist()


@pytest.mark.parametrize("shards", [1, 300])
def test_sparse_column_round_trips(shards):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(-(2**63), 2**63 - 1, 5001))
    weights = rng.integers(-(2**25), 2**25, len(keys)) * (rng.random(len(keys)) < 0.05)
    parcels = [
        *deal("any", shards, 0, keys, weights),
        *deal("any", shards, 1, keys, weights + 1),
    ]
    assert np.array_equal(
        opened(parcels, "any", 2), np.hstack([[keys, weights], [keys, weights + 1]])
    )
