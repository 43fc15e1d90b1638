"""Analysis reports rendered as HTML into an outbox table for allow-listed recipients.

Nothing is sent: delivery is left to whatever reads the outbox. Text is
HTML-escaped before line breaks become ``<br>``, so report text can never
inject markup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.session import work_dir
from civicstat.sources.tables import load

DEFAULT_ALLOWED = ("owner0@example.jp", "owner1@example.jp")


def html_body(text: Column) -> Column:
    """Escape &, <, >, " and ' and turn each CRLF, LF or CR into <br>; NULL gives ''."""
    s = F.coalesce(text, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        s = F.replace(s, F.lit(raw), F.lit(entity))
    return F.regexp_replace(s, r"\r\n|\n|\r", "<br>")


def render_outbox(reports: DataFrame, allowed: Sequence[str] = DEFAULT_ALLOWED) -> DataFrame:
    """Keep reports whose recipient is allowed (exact match) and render their body.

    ``reports`` has recipient, subject and body plus any key columns, which
    are kept. The allow-list is configuration, so it is a literal set.
    """
    kept = reports.filter(F.col("recipient").isin(list(allowed)))
    return kept.withColumn("body_html", html_body(F.col("body"))).drop("body")


def conversation_reports(conversations: DataFrame) -> DataFrame:
    """One report per assistant turn, addressed to the conversation's owner."""
    turns = conversations.filter(F.col("role") == "assistant")
    return turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit("owner"), F.pmod(F.col("conv_id"), F.lit(3)).cast("string"), F.lit("@example.jp")).alias("recipient"),
        F.concat(F.lit("Conversation "), F.col("conv_id").cast("string"), F.lit(" turn "), F.col("turn").cast("string")).alias("subject"),
        F.col("text").alias("body"),
    )


def report_outbox(spark: SparkSession, data_dir: str, output: str | None = None,
                  allowed: Sequence[str] = DEFAULT_ALLOWED) -> DataFrame:
    """Render assistant turns as HTML reports and write them to the outbox table."""
    outbox = render_outbox(conversation_reports(load(spark, data_dir, "conversations")), allowed).select(
        "conv_id", "turn", "recipient", "subject", "body_html"
    )
    target = output or work_dir(spark, "outbox")
    outbox.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


REPORT_OUTBOX_SQL = r"""
SELECT conv_id, turn, 'owner' || CAST(((conv_id % 3) + 3) % 3 AS VARCHAR) || '@example.jp' AS recipient,
       'Conversation ' || CAST(conv_id AS VARCHAR) || ' turn ' || CAST(turn AS VARCHAR) AS subject,
       regexp_replace(
         replace(replace(replace(replace(replace(COALESCE(text, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                 '"', '&quot;'), '''', '&#x27;'),
         '\r\n|\n|\r', '<br>', 'g') AS body_html
FROM conversations
WHERE role = 'assistant' AND ((conv_id % 3) + 3) % 3 IN (0, 1)"""
