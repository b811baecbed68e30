"""Arrow batches as flat NumPy arrays, in slices small enough for any task.

A list of lists is held as its values and its ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Work arrays are many times the size of their text, and are fastest while they fit the CPU cache.
SLICE_BYTES = 2**19


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cuts texts or lists into runs of about ``size`` bytes or elements. No value is split."""
    nested = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if nested else pc.binary_length(values)
    run = counts_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(values)]
    return map(slice, cuts, cuts[1:])


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that applies ``kernel`` to one slice of each batch after another."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(values[part]) for part in iter_slices(values, size)]
        )

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, result_type)


def flatten_to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts and their bounds. Texts that are not empty get the affixes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    filled = texts.filter(lengths > 0).cast(pa.large_binary())
    between = pa.scalar(after + before, pa.large_binary())
    joined = pc.binary_join(list_array(filled, [0, len(filled)]), between)[
        0
    ].as_buffer()
    data = b"".join([before, joined, after]) if len(filled) else b""
    return data, counts_to_offsets(lengths + len(after + before) * (lengths > 0))


def counts_to_offsets(counts) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one range after another."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduces each list along the last axis; an empty list gives zero."""
    filled = np.flatnonzero(np.diff(bounds))
    result = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype or values.dtype)
    result[..., filled] = operation.reduceat(
        values, bounds[filled], axis=-1, dtype=result.dtype
    )
    return result


def run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The positions at which a list begins or its value changes."""
    begins = np.ones(len(values) + 1, bool)
    begins[1:-1] = values[1:] != values[:-1]
    begins[bounds] = True
    return np.flatnonzero(begins[:-1])


def list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
