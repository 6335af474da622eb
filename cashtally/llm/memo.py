"""Size-bounded caches that can be serialized to executors with the object that owns them."""

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BYTES = 12 << 20
_MAX_ENTRIES = 170_000
_MAX_KEY_LENGTH = 64


class Memo(dict):
    """Memoizes a function for short keys. The cache is cleared when it is full."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Sized) -> object:
        value = self.compute(key)
        if len(self) >= _MAX_ENTRIES:
            self.clear()
        if len(key) <= _MAX_KEY_LENGTH:
            self[key] = value
        return value


class BatchMemo:
    """Applies a string function to whole arrays and caches the results in Arrow.

    This uses a fifth of the memory of a dict, and all of it can be released after a task.
    """

    def __init__(self, compute: Callable[[str], object], kind: pa.DataType) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def __call__(self, keys: pa.StringArray) -> pa.Array:
        """Return the result for each key, computing only distinct uncached keys in Python."""
        # Evict the newest entries, since the earliest keys tend to be the most frequent.
        while self._keys.nbytes + self._values.nbytes > _MAX_BYTES:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]

        encoded = keys.dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(new_keys))

        new_values = list(map(self._compute, new_keys.to_numpy(zero_copy_only=False)))
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays(
            [self._values, pa.array(new_values, self._values.type)]
        )
        return self._values.take(cache_indices).take(encoded.indices)
