"""Consecutive positions in a global order without funnelling rows into one task.

``row_number()`` over a window with no partition moves every row to a single
task. Here Spark range-partitions and sorts the rows; within a partition the
row index comes from ``monotonically_increasing_id`` (partition id in the
high bits, row index in the low 33), and each partition's offset is the
count of rows in the partitions before it. Only the per-partition counts,
one row per partition, are gathered and broadcast; the rows stay spread
over all tasks and never leave the JVM.

The sorted, tagged rows are written once as a table in the session's shared
checkpoint folder before counts and indexes are read from them: range
boundaries come from a sample of the input, so two evaluations of an
unmaterialized plan could cut the partitions differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.session import work_dir
from civicstat.sources.tables import materialize

_LOW_BITS = 33


def with_position(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column numbering rows in ``order``.

    The order columns should identify a row, so that the numbering is the
    same on every run (and on a recomputed partition).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.withColumn("_row_id", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright("_row_id", _LOW_BITS).alias("_part"),
            F.col("_row_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)).alias("_index"),
        ),
        work_dir(spark, "positions"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_index")).cast("long").alias(name)
    )
