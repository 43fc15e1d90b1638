"""Arrow batches in pieces of bounded size, for work that makes much more of its input."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def light_slices(batches: Iterator[pa.Array], max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts or binary values of all batches in order, in runs of ``max_bytes`` and at most one value more."""
    for values in batches:
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        runs = (np.cumsum(sizes) - sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(values)]
        for begin, end in zip(edges, edges[1:]):
            yield values.slice(begin, end - begin)
