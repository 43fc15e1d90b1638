"""Work on large batches goes in slices of bounded size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from civicstat.functions.batches import light_slices


def test_slices_are_bounded_and_keep_every_value():
    batches = [pa.array([b"x" * n if n is not None else None for n in sizes], pa.binary()) for sizes in ([], [3, None, 0, 9], [40, 1, 1, 40, 5])]
    slices = list(light_slices(iter(batches), 10))
    assert pa.concat_arrays(slices) == pa.concat_arrays(batches)
    assert all(sum(len(v or b"") for v in s.to_pylist()[:-1]) < 10 for s in slices)
