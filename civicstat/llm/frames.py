"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civicstat.session import work_dir


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened by underscores until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Steps that several later ones read are computed a single time this way,
    and a lost executor costs a read instead of a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
