"""Sort and search 64-bit hashes within a task, much faster than NumPy's general-purpose routines.

The speedup relies on hashes being uniformly distributed. Other inputs still give exact results, but more slowly.
"""

import numpy as np

# The index samples one key per stride. A binary search then advances from the indexed position by these step sizes.
_STRIDE, _STEPS = 8, (16, 8, 4, 2, 1)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. The sort is stable.

    Sorting values is far cheaper than `argsort`, so each key's leading bits are packed with its index and sorted.
    """
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    min_key = keys.min()
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = (keys - min_key).view(np.uint64)
    packed <<= 64 - (int(keys.max()) - int(min_key)).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    keys = keys.take(indices)
    if is_sorted(keys):
        return keys, indices
    full_key_order = np.argsort(keys, kind="stable")
    return keys[full_key_order], indices[full_key_order]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    keys, original_indices = sort_with_indices(keys)
    keys, run_ids = runs(keys)
    inverse = np.empty_like(original_indices)
    inverse[original_indices] = run_ids
    return keys, inverse


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `distinct` for keys that are already sorted."""
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    keys = keys.compress(is_run_start)
    run_ids = is_run_start.astype(np.int64)
    run_ids[:1] = 0
    return keys, run_ids.cumsum(out=run_ids)


def is_sorted(keys: np.ndarray) -> bool:
    """Return whether the keys are in non-decreasing order."""
    return (keys[1:] >= keys[:-1]).all()


class SortedHashIndex:
    """Looks up hashes in a sorted, non-empty array of `keys`, using their leading bits to pick a starting position."""

    def __init__(self, keys: np.ndarray):
        sampled_keys = keys[_STRIDE::_STRIDE]
        self._keys = keys
        self._shift = max(
            0,
            (int(keys[-1]) - int(keys[0])).bit_length()
            - len(sampled_keys).bit_length()
            - 1,
        )
        self._starts = (
            np.cumulative_sum(
                np.bincount(self._ranges(sampled_keys)), include_initial=True
            )
            * _STRIDE
        )

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the last key less than or equal to each query, or 0 if there is none."""
        keys = self._keys
        queries = queries.clip(keys[0], keys[-1])
        indices = self._starts.take(self._ranges(queries), mode="clip")
        for step in _STEPS:
            indices += step * (keys.take(indices + step, mode="clip") <= queries).view(
                np.int8
            )
        unresolved = np.flatnonzero(keys.take(indices + 1, mode="clip") <= queries)
        indices[unresolved] = (
            np.searchsorted(keys, queries[unresolved], side="right") - 1
        )
        return indices

    def _ranges(self, keys: np.ndarray) -> np.ndarray:
        return ((keys - self._keys[0]).view(np.uint64) >> self._shift).view(np.int64)
