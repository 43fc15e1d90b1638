"""Questions against the semantic model: field tagging and verified-question matching.

``tag_terms`` finds the model fields a question mentions through their
synonyms. Where one match lies inside a longer one only the longer is kept,
and a synonym that names several fields returns all of them.

``match_verified`` pairs each question with the verified question whose
character-bigram set is most similar (Jaccard).

Both lists are part of the library, not data, so every question is compared
with them inside its own row by built-in array functions; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.plans.semantic import MODEL, SemanticModel
from civicstat.sources.tables import load

# Questions this library answers: the job that answers it, and the question in
# Japanese and in English, worded after the columns the job returns.
VERIFIED_QUESTIONS = (
    ("pop_mean_by_year", "各年の平均人口は何人ですか", "What was the mean population in each year"),
    ("births_deaths_by_year", "一年に何人生まれ、何人亡くなりましたか", "How many people were born and how many died each year"),
    ("moves_by_year", "転入した人と転出した人は年に何人ですか", "How many people moved in and out each year"),
    ("tram_annual", "路面電車には年度ごとに何人乗り、運賃はいくらでしたか", "How many people took the tram in a fiscal year and what did they pay"),
    ("tram_recent", "この二年間、路面電車に毎月何人乗りましたか", "How many people took the tram in each of the last 24 months"),
    ("pass_share", "路面電車の客のうち定期券の人は何割ですか", "What part of tram passengers travels on a season ticket"),
    ("airport_by_year", "空港を使った人は年度ごとに何人ですか", "How many passengers used the airport in each fiscal year"),
    ("tram_vs_airport", "路面電車と空港では、月にどちらの客が多いですか", "Are there more tram or more airport passengers in a month"),
    ("fire_annual", "火事は年に何件あり、損害はいくらですか", "How many fires were there in a year and what did they cost"),
    ("accidents_by_year", "交通事故の件数と死者、傷者は年に何人ですか", "How many road accidents, deaths and injuries were there each year"),
    ("museum_by_year", "博物館には年度ごとに何人入りましたか", "How many people visited the museum in each fiscal year"),
    ("zoo_by_year", "動物園には年度ごとに何人入りましたか", "How many people visited the zoo in each fiscal year"),
    ("waste_by_year", "集めたごみは年度ごとに何トンですか", "How many tonnes of waste were collected in each fiscal year"),
    ("spend_by_category", "家庭は何にいくら使っていますか", "What do households spend their money on"),
)


def synonym_table(spark: SparkSession, model: SemanticModel = MODEL) -> DataFrame:
    """(term, field) pairs of the model: synonyms and English field names, lower-cased."""
    rows = set()
    for lt in model.tables.values():
        for item in (*lt.dimensions, *lt.facts, *lt.metrics):
            field = f"{lt.name}.{item.name}"
            for term in item.synonyms:
                rows.add((term.lower(), field))
            if not item.name.startswith("muni_") and item.name not in ("month",):
                rows.add((item.name.replace("_", " ").lower(), field))
    return spark.createDataFrame(sorted(rows), "term string, field string")


def user_questions(conversations: DataFrame) -> DataFrame:
    """Questions asked by users: conv_id, turn, question."""
    return conversations.filter(F.col("role") == "user").select("conv_id", "turn", F.col("text").alias("question"))


def _text_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def tag(questions: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Fields each question mentions: conv_id, turn, term, field, start (1-based).

    The list of terms is part of the model, so each question is searched
    inside its own row; equal keys never mix two questions.
    """
    terms = sorted(r.term for r in synonyms.select("term").distinct().collect())
    q = F.lower(F.col("question"))

    def places(term: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(q) - F.length(term) + 1)
        hits = F.filter(starts, lambda p: F.substring(q, p, F.length(term)) == term)
        return F.transform(hits, lambda p: F.struct(p.alias("start"), (-F.length(term)).alias("less"), term.alias("term")))

    mentioned = F.filter(_text_array(terms), lambda t: F.contains(q, t))
    found = questions.select("conv_id", "turn", F.array_sort(F.flatten(F.transform(mentioned, places))).alias("found"))
    # A match inside an earlier or longer one is dropped.
    outer = F.filter(
        "found",
        lambda m: ~F.exists(
            "found",
            lambda o: (o != m) & (o["start"] <= m["start"]) & (o["start"] - o["less"] >= m["start"] - m["less"]),
        ),
    )
    rows = found.select("conv_id", "turn", F.explode(outer).alias("m"))
    return rows.select("conv_id", "turn", F.col("m.term").alias("term"), F.col("m.start").alias("start")).join(
        F.broadcast(synonyms), "term"
    ).select("conv_id", "turn", "term", "field", "start")


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each user question with the model fields its text mentions."""
    return tag(user_questions(load(spark, data_dir, "conversations")), synonym_table(spark))


def verified_table(spark: SparkSession) -> DataFrame:
    """The verified questions in both languages: name, job, lang, question."""
    rows = [(job, job, lang, text) for job, ja, en in VERIFIED_QUESTIONS for lang, text in (("ja", ja), ("en", en))]
    return spark.createDataFrame(rows, "name string, job string, lang string, question string")


def _bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring characters; none for a text of fewer than two."""
    norm = F.regexp_replace(F.lower(text), r"\s+", " ")
    starts = F.when(F.length(norm) >= 2, F.sequence(F.lit(1), F.length(norm) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda p: F.substring(norm, p, 2)))


def match(questions: DataFrame, verified: DataFrame) -> DataFrame:
    """Each question's most similar verified question by bigram Jaccard (ties by name, then language).

    The few verified questions are compared inside each question's own row.
    Questions sharing no bigram with any of them keep a NULL match.
    """
    known = [
        F.struct(F.lit(r.name).alias("name"), F.lit(r.lang).alias("lang"), F.lit(r.job).alias("job"),
                 F.lit(r.question).alias("question"), _text_array(r.grams).alias("grams"))
        for r in verified.select("*", _bigrams(F.col("question")).alias("grams")).orderBy("name", "lang").collect()
    ]

    def score(v: Column) -> Column:
        shared = F.size(F.array_intersect(F.col("grams"), v["grams"]))
        return shared / F.greatest(F.size("grams") + F.size(v["grams"]) - shared, F.lit(1))

    scored = F.transform(F.array(*known), lambda v: F.struct(
        score(v).alias("similarity"), v["name"].alias("name"), v["question"].alias("question"), v["job"].alias("job")))
    best = F.reduce(
        F.slice("scored", 2, len(known)), F.col("scored")[0],
        lambda a, b: F.when(b["similarity"] > a["similarity"], b).otherwise(a))
    found = (
        questions.withColumn("grams", F.coalesce(_bigrams(F.col("question")), F.array().cast("array<string>")))
        .withColumn("scored", scored)
        .withColumn("best", best)
        .withColumn("best", F.when(F.col("best.similarity") > 0, F.col("best")))
    )
    return found.select(
        "conv_id", "turn", "question", F.col("best.name").alias("verified_name"),
        F.col("best.question").alias("verified_question"), F.col("best.job").alias("job"),
        F.col("best.similarity").alias("similarity"))


def match_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user question with its nearest verified question."""
    return match(user_questions(load(spark, data_dir, "conversations")), verified_table(spark))
