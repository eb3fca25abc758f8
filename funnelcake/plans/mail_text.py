"""E-mail text analytics: click summaries, text metrics, tokens without stop and
product words, ten-emotion profiles, and their correlation with revenue.

Plan shape.  Tokenising is ``regexp_extract_all`` + ``explode`` (JVM-side);
word lists are a small fixed table, so they are broadcast to the token join;
the emotion profile is a pivot over the ten labels listed up front (no extra
pass to find the pivot values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.correlation import correlations_with
from funnelcake.operators.frames import global_row_number
from funnelcake.sources.tables import Tables

# Emotion labels of the lexicon, in output order.
EMOTIONS = ["anticipation", "positive", "trust", "anger", "disgust", "fear", "negative", "joy", "surprise", "sadness"]

WORD_PATTERN = r"[\p{L}\p{N}']+"
TEXT_METRICS = ["subject_chars", "subject_words", "body_chars", "body_words"]


def click_summary(clicks: DataFrame) -> DataFrame:
    """Clicks, time and order value per recipient and subject where no click time repeats."""
    groups = (clicks.groupBy("recipient_email", "subject")
              .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("click_time").alias("_times"),
                   F.sum("duration_minutes").alias("total_duration"), F.sum("subtotal").alias("revenue"))
              .filter(F.col("_times") == F.col("clicks")).drop("_times"))
    ranked = global_row_number(groups, [F.desc("revenue"), F.asc("recipient_email"), F.asc("subject")], "position")
    return ranked.select("position", "recipient_email", "subject", "clicks", "total_duration", "revenue")


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for empty text)."""
    return F.size(F.regexp_extract_all(text, F.lit(r"\S+"), 0)).cast("int")


def message_text_metrics(clicks: DataFrame) -> DataFrame:
    """Per distinct (subject, body): lengths, word counts, clicks, revenue and recipient domains."""
    domain = F.lower(F.trim(F.substring_index("recipient_email", "@", -1)))
    return (clicks.groupBy("subject", "body_text")
            .agg(F.count(F.lit(1)).alias("clicks"), F.sum("subtotal").alias("revenue"),
                 F.count_distinct(domain).alias("domains"))
            .select("subject", "body_text",
                    F.char_length("subject").cast("int").alias("subject_chars"),
                    word_count(F.col("subject")).alias("subject_words"),
                    F.char_length("body_text").cast("int").alias("body_chars"),
                    word_count(F.col("body_text")).alias("body_words"),
                    "clicks", "revenue", "domains"))


def _listed_words(word_lists: DataFrame, lists: list[str]) -> DataFrame:
    return (word_lists.filter(F.col("list").isin(lists))
            .select(F.lower(F.trim("word")).alias("word")).distinct())


def message_tokens(clicks: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Lower-cased words of each message subject and body, without stop and product words."""
    messages = clicks.select("subject", "body_text").distinct()
    texts = (messages.select("subject", F.lit("subject").alias("part"), F.col("subject").alias("_text")).distinct()
             .unionByName(messages.select("subject", F.lit("body").alias("part"), F.col("body_text").alias("_text"))))
    words = texts.select("subject", "part",
                         F.explode(F.regexp_extract_all(F.lower("_text"), F.lit(WORD_PATTERN), 0)).alias("word"))
    # Word lists are an input table with no size bound of their own: AQE
    # broadcasts them only when their measured size is under the threshold.
    removed = _listed_words(word_lists, ["stop", "product"])
    return (words.join(removed, "word", "left_anti")
            .groupBy("subject", "part", "word").agg(F.count(F.lit(1)).alias("n")))


def emotion_lexicon(word_lists: DataFrame) -> DataFrame:
    return (word_lists.filter(F.col("list") == "emotion")
            .select(F.lower(F.trim("word")).alias("word"), "label").distinct())


def emotion_profile(clicks: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Per subject: distinct words carrying each of the ten emotion labels (0 when none)."""
    words = message_tokens(clicks, word_lists).select("subject", "word").distinct()
    tagged = words.join(emotion_lexicon(word_lists), "word")
    counts = tagged.groupBy("subject").pivot("label", EMOTIONS).agg(F.count_distinct("word"))
    subjects = clicks.select("subject").distinct()
    out = subjects.join(counts, "subject", "left")
    return out.select("subject", *[F.coalesce(F.col(e), F.lit(0)).cast("bigint").alias(e) for e in EMOTIONS])


def emotion_revenue_correlation(clicks: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Pearson correlation of each emotion count and text metric with revenue per subject."""
    metrics = message_text_metrics(clicks)
    per_subject = metrics.groupBy("subject").agg(
        F.sum("revenue").alias("revenue"),
        F.min(F.struct("body_text", *TEXT_METRICS)).alias("_m"))
    per_subject = per_subject.select("subject", "revenue", *[F.col(f"_m.{m}").alias(m) for m in TEXT_METRICS])
    joined = per_subject.join(emotion_profile(clicks, word_lists), "subject")
    return correlations_with(joined, EMOTIONS + TEXT_METRICS, "revenue")


# ---- entries reading the raw tables under ``root`` ----

def click_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return click_summary(Tables(spark, root).mail_clicks)


def message_text_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return message_text_metrics(Tables(spark, root).mail_clicks)


def message_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return message_tokens(t.mail_clicks, t.word_lists)


def emotion_profile_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emotion_profile(t.mail_clicks, t.word_lists)


def emotion_revenue_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emotion_revenue_correlation(t.mail_clicks, t.word_lists)


# ---- reference SQL (DuckDB) ----

CLICK_SUMMARY_SQL = """
WITH g AS (SELECT recipient_email, subject, count(*) AS clicks, sum(duration_minutes) AS total_duration,
                  sum(subtotal) AS revenue
           FROM mail_clicks GROUP BY ALL HAVING count(DISTINCT click_time) = count(*))
SELECT row_number() OVER (ORDER BY revenue DESC, recipient_email, subject) AS position, * FROM g
"""

MESSAGE_TEXT_METRICS_SQL = r"""
SELECT subject, body_text,
       CAST(length(subject) AS INTEGER) AS subject_chars,
       CAST(len(regexp_extract_all(subject, '\S+')) AS INTEGER) AS subject_words,
       CAST(length(body_text) AS INTEGER) AS body_chars,
       CAST(len(regexp_extract_all(body_text, '\S+')) AS INTEGER) AS body_words,
       count(*) AS clicks, sum(subtotal) AS revenue,
       count(DISTINCT lower(trim(split_part(recipient_email, '@', -1)))) AS domains
FROM mail_clicks GROUP BY subject, body_text
"""

MESSAGE_TOKENS_SQL = r"""
WITH m AS (SELECT DISTINCT subject, body_text FROM mail_clicks),
t AS (SELECT DISTINCT subject, 'subject' AS part, subject AS txt FROM m
      UNION ALL SELECT subject, 'body' AS part, body_text AS txt FROM m),
w AS (SELECT subject, part, unnest(regexp_extract_all(lower(txt), '[\p{L}\p{N}'']+')) AS word FROM t),
s AS (SELECT DISTINCT lower(trim(word)) AS word FROM word_lists WHERE list IN ('stop', 'product'))
SELECT subject, part, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM s) GROUP BY ALL
"""
