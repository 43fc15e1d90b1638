"""Encode many texts by encoding each of their different fragments once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 23


def text_slices(batch: pa.RecordBatch, place: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take about ``limit`` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def encode_by_fragment(texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]) -> pa.ListArray:
    """The ids of every text that is cut at each of its blanks; a null text counts as empty.

    ``encode`` gets the different fragments, without their blanks, and returns
    a list of ids for each. A text's ids are those of its fragments in order.
    """
    cut = pc.split_pattern(pc.fill_null(texts, ""), " ")
    numbered = cut.values.dictionary_encode()
    ids = encode(numbered.dictionary).take(numbered.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(cut.offsets), ids.values)
