"""Report outbox rendering, question tagging and verified-question matching."""

from __future__ import annotations

from civicstat.plans import questions, reports
from tests.oracle import assert_same_rows


def test_outbox_matches_sql(spark, sf_small, scratch_dir):
    out = reports.report_outbox(spark, sf_small, output=scratch_dir + "/outbox")
    assert assert_same_rows(out, sf_small, reports.REPORT_OUTBOX_SQL) > 0


def test_outbox_escapes_and_filters(spark):
    # Made-up reports.
    df = spark.createDataFrame([
        ("owner0@example.jp", "s", "a<b & 'c'\r\nd\re\nf"),
        ("owner2@example.jp", "s", "x"),
        ("OWNER0@example.jp", "s", "x"),
        ("owner1@example.jp", "s", None),
    ], "recipient string, subject string, body string")
    got = {r.recipient: r.body_html for r in reports.render_outbox(df).collect()}
    assert got == {"owner0@example.jp": "a&lt;b &amp; &#x27;c&#x27;<br>d<br>e<br>f", "owner1@example.jp": ""}


def test_tagging_keeps_longest_match_and_all_fields(spark):
    # Made-up questions.
    qs = spark.createDataFrame([
        (1, 0, "火事の件数と事故の件数を比較して"),
        (2, 0, "Show tram passengers and fares"),
        (3, 0, "件数を教えて"),
    ], "conv_id long, turn long, question string")
    syn = questions.synonym_table(spark)
    got = questions.tag(qs, syn).collect()
    q1 = {(r.term, r.field) for r in got if r.conv_id == 1}
    assert ("火事の件数", "fire.fires") in q1
    assert ("事故の件数", "accidents.value") in q1
    assert not any(t == "件数" for t, _ in q1)
    q2 = {r.field for r in got if r.conv_id == 2}
    assert {"tram.riders", "tram.revenue"} <= q2
    q3 = {r.field for r in got if r.conv_id == 3}
    assert len(q3) >= 2


def test_matching_prefers_the_closest_verified_question(spark):
    # Made-up questions.
    qs = spark.createDataFrame([
        (1, 0, "この二年間、毎月何人が路面電車に乗りましたか"),
        (2, 0, "In a month, are there more tram than airport passengers"),
        (3, 0, "zzzz"),
    ], "conv_id long, turn long, question string")
    got = {r.conv_id: r for r in questions.match(qs, questions.verified_table(spark)).collect()}
    assert got[1].job == "tram_recent"
    assert got[2].job == "tram_vs_airport"
    assert got[3].verified_name is None


def test_questions_that_share_a_key_stay_apart(spark):
    # Made-up questions.
    qs = spark.createDataFrame(
        [(1, 0, "How many road accidents, deaths and injuries were there"), (1, 0, "What do households spend"), (1, 1, None)],
        "conv_id long, turn long, question string")
    got = {r.question: r.job for r in questions.match(qs, questions.verified_table(spark)).collect()}
    assert got == {qs.collect()[0].question: "accidents_by_year", "What do households spend": "spend_by_category", None: None}



def test_outbox_matches_sql_on_odd_rows(spark, odd_dir, scratch_dir):
    out = reports.report_outbox(spark, odd_dir, output=scratch_dir + "/outbox-odd")
    assert_same_rows(out, odd_dir, reports.REPORT_OUTBOX_SQL)
