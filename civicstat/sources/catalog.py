"""Tables in Spark's catalog, with comments and defaults on their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.functions.text import quote_ident


def _quoted(table: str) -> str:
    return ".".join(map(quote_ident, table.split(".")))


def publish_table(
    df: DataFrame, table: str, path: str, comments: Mapping[str, str] | None = None, defaults: Mapping[str, str] | None = None
) -> None:
    """Publish ``df`` as catalog table ``table``, stored in the new folder ``path``.

    A table of that name is replaced. ``comments`` and ``defaults`` (SQL
    constants) are by column.
    """
    comments = comments or {}
    columns = [F.col(quote_ident(c)).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(quote_ident(c)) for c in df.columns]
    df.select(*columns).write.mode("overwrite").option("path", path).format("parquet").saveAsTable(_quoted(table))
    for column, value in (defaults or {}).items():
        df.sparkSession.sql(f"ALTER TABLE {_quoted(table)} ALTER COLUMN {quote_ident(column)} SET DEFAULT {value}")


def add_rows(df: DataFrame, table: str) -> None:
    """Add rows to a catalog table by column name; columns that ``df`` lacks get their default, or null."""
    names = ", ".join(map(quote_ident, df.columns))
    df.sparkSession.sql(f"INSERT INTO {_quoted(table)} ({names}) SELECT {names} FROM {{rows}}", rows=df)


def column_comments(df: DataFrame) -> dict[str, str]:
    """The comments of a catalog table's columns."""
    return {f.name: f.metadata["comment"] for f in df.schema.fields if f.metadata.get("comment")}
