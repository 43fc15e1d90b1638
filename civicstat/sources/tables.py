"""Loading the stored tables a job reads.

Tables are Parquet datasets named after the table inside one data folder.
Reading through ``spark.read.parquet`` keeps projection and filter pushdown:
a query that selects two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder, in the order given."""
    return [load(spark, data_dir, n) for n in names]


def preview(spark: SparkSession, data_dir: str, name: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table, for a look at its shape."""
    return load(spark, data_dir, name).limit(n)


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Store one stage of a job as Parquet and return the stored table.

    Reading the stored rows back cuts the lineage, so later stages neither
    recompute the stage nor repeat its side effects after a lost executor.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def unique_names(header: list[str]) -> list[str]:
    """Column names that differ even without regard to case, in header order."""
    taken = {name.lower() for name in header}
    used: set[str] = set()
    out = []
    for i, name in enumerate(header):
        base = choice = name or f"column_{i + 1}"
        n = 1
        while choice.lower() in used or (choice != name and choice.lower() in taken):
            n += 1
            choice = f"{base}_{n}"
        used.add(choice.lower())
        out.append(choice)
    return out
