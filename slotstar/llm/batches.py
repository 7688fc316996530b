"""Working on Arrow batches of text inside a task, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 * 2**20


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of the given sizes into runs that exceed `limit` by at most one row."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return map(slice, [0, *cuts], [*cuts, len(sizes)])


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, piece_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function of `compute`, which gets about `piece_bytes` of whole texts per call.

    The first argument holds the texts, with nulls made empty. Further columns are cut alike.
    """

    def apply(texts: pa.Array, *others: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        runs = chunk_by_size(pc.binary_length(texts).to_numpy(), piece_bytes)
        return pa.concat_arrays(
            [compute(texts[run], *(other[run] for other in others)) for run in runs]
        )

    return arrow_udf(apply, result_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of its run for every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(chosen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many elements of each run are true."""
    return np.diff(np.searchsorted(np.flatnonzero(chosen), offsets))


def interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open intervals."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, end to end and uncopied, and the offset of each value."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray | bytes, starts: np.ndarray) -> pa.Array:
    """The bytes as binary values that begin at `starts`, uncopied."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or binary."""
    plain = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, plain), np.uint64, len(plain))
