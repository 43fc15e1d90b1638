"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's input. The first four
stages return the columns of ``documents``; the last adds the piece ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicstat.llm.contamination import remove_leaking_documents
from civicstat.llm.frames import stored
from civicstat.llm.lines import remove_repeated_lines
from civicstat.llm.near_copies import keep_one_of_each_group
from civicstat.llm.pieces import encode_documents
from civicstat.llm.quality import keep_good_documents
from civicstat.sources.tables import load

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-copy dedup", keep_one_of_each_group),
    ("benchmark decontamination", remove_leaking_documents),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in order to the whole documents table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
