"""Names that give a value away from elsewhere in the text."""

from __future__ import annotations

from civicstat.llm.privacy import masked, personal_spans
from tests.llm.rows import documents, prose


def test_a_short_name_far_from_the_address_is_removed(spark):
    # Made-up names and addresses, none of them real.
    rows = [(k, f"Notes by Quillfeather Oz\n{prose(k, 90)}\nwrite to quill@mail.example") for k in range(6)]
    rows += [(100 + k, f"Notes by nobody\n{prose(100 + k, 90)}\nwrite to user{k}@mail.example") for k in range(9)]
    for row in personal_spans(documents(spark, rows)).select("doc_id", "text", masked("text", "spans").alias("left")).collect():
        assert row.left.split() == [
            "[email]" if "@" in word else word for word in row.text.split() if word not in ("Quillfeather", "Oz")
        ]
