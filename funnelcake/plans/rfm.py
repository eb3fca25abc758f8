"""RFM segmentation of donors: recency, frequency and money scored by quartile.

Plan shape: one partial+final aggregate per donor (``rfm_base``); the three
quartile sets come from a single global aggregate whose one-row result is
broadcast back onto the donors (never a window ``OVER ()``, which would send
every donor to one task); segment names are a JVM-side ``CASE`` over the 64
possible codes, so no join is needed for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.quantiles import exact_quantiles
from funnelcake.sources.tables import Tables

# Segment name for each RFM code (100*R + 10*F + M); codes not listed fall to "Other".
SEGMENT_CODES: list[tuple[str, list[int]]] = [
    ("Champion", [444]),
    ("Loyal Customer", [334, 342, 343, 344, 433, 434, 443]),
    ("Potential Loyalist", [341, 332, 333, 412, 413, 414, 431, 432, 441, 442, 421, 422, 423, 424]),
    ("Recent Customer", [411]),
    ("Promising", [311, 312, 313, 331]),
    ("Needing Attention", [212, 213, 214, 231, 232, 233, 241, 314, 321, 322, 323, 324]),
    ("About to Sleep", [211]),
    ("At Risk", [112, 113, 114, 131, 132, 133, 142, 124, 123, 122, 121, 224, 223, 222, 221]),
    ("Cant Lose", [134, 143, 144, 234, 242, 243, 244]),
    ("Hibernating", [141]),
    ("Lost", [111]),
]

# Country spellings folded into one name.
COUNTRY_RECODE = {
    "United Kingdom (UK)": "United Kingdom",
    "United States (US)": "United States",
}

QUARTILES = [0.25, 0.5, 0.75]


def _as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def rfm_base(gifts: DataFrame, as_of: dt.date | str | None = None, donor_col: str = "donor_id",
             count_col: str = "donations", money_col: str = "aud_revenue", date_col: str = "dot") -> DataFrame:
    """Per donor: summed donation counts, summed revenue, days since the last gift.

    Every gift row counts, repeated rows included.  ``as_of`` is the run date
    (today when not given); recency is negative for gifts dated after it.
    """
    return (gifts.groupBy(F.col(donor_col).alias("donor_id"))
            .agg(F.sum(count_col).cast("bigint").alias("frequency"),
                 F.sum(money_col).alias("monetary"),
                 F.max(date_col).alias("_last"))
            .select("donor_id", "frequency", "monetary",
                    F.datediff(_as_of_column(as_of), F.col("_last")).cast("bigint").alias("recency")))


def _score_low_is_good(x: Column, q: Column) -> Column:
    """Recency: large values score 1; a value equal to p25 scores 3."""
    return (F.when(x.isNull(), F.lit(None))
            .when(x >= q[2], 1).when(x >= q[1], 2).when(x >= q[0], 3).otherwise(4)).cast("int")


def _score_high_is_good(x: Column, q: Column) -> Column:
    """Frequency and money: <= p25 scores 1, < p50 2, < p75 3, else 4."""
    return (F.when(x.isNull(), F.lit(None))
            .when(x <= q[0], 1).when(x < q[1], 2).when(x < q[2], 3).otherwise(4)).cast("int")


def rfm_scores(base: DataFrame) -> DataFrame:
    """Quartile scores 1-4 and the composite code 100R + 10F + M.

    Quartiles are exact and linearly interpolated, as ``percentile`` gives
    them, but computed from a distributed value histogram (no task holds every
    distinct money total); the one-row result is broadcast to the donors.
    """
    bounds = exact_quantiles(base, {"_qr": "recency", "_qf": "frequency", "_qm": "monetary"}, QUARTILES)
    scored = base.crossJoin(F.broadcast(bounds))
    r = _score_low_is_good(F.col("recency"), F.col("_qr"))
    f = _score_high_is_good(F.col("frequency"), F.col("_qf"))
    m = _score_high_is_good(F.col("monetary"), F.col("_qm"))
    return (scored.select("donor_id", "frequency", "monetary", "recency",
                          r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
            .withColumn("rfm_code", (100 * F.col("r_score") + 10 * F.col("f_score") + F.col("m_score")).cast("int")))


def segment_name(code: Column) -> Column:
    """Name of the RFM segment of ``code``; NULL or unlisted codes give 'Other'."""
    expr = None
    for name, codes in SEGMENT_CODES:
        cond = code.isin(codes)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Other")


def clean_country(nc: Column) -> Column:
    """Fold the alternative spellings in ``COUNTRY_RECODE``; other text is kept."""
    expr = None
    for raw, clean in COUNTRY_RECODE.items():
        expr = F.when(nc == raw, clean) if expr is None else expr.when(nc == raw, clean)
    return expr.otherwise(nc)


def donor_country(gifts: DataFrame) -> DataFrame:
    """Distinct cleaned countries per donor (NULL country kept as a row)."""
    return gifts.select("donor_id", clean_country(F.col("nc")).alias("country")).distinct()


def rfm_segments(gifts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Donor scores with segment names, one row per donor and cleaned country."""
    scores = rfm_scores(rfm_base(gifts, as_of))
    named = scores.withColumn("segment", segment_name(F.col("rfm_code")))
    return named.join(donor_country(gifts), "donor_id", "left")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Donors, gifts and revenue per segment and country."""
    return (segments.groupBy("segment", "country")
            .agg(F.count_distinct("donor_id").alias("donors"),
                 F.sum("frequency").cast("bigint").alias("frequency"),
                 F.sum("monetary").alias("monetary"),
                 F.avg("recency").alias("avg_recency")))


def run_rfm_segments(spark: SparkSession, root: str, target: str, as_of=None) -> DataFrame:
    """Whole segmentation job: score, name, attach country, overwrite ``target``."""
    from funnelcake.sources.sinks import overwrite_table
    result = rfm_segments(Tables(spark, root).gifts, as_of)
    overwrite_table(result, target)
    return result


# ---- entries reading the raw tables under ``root`` ----

def rfm_base_query(spark: SparkSession, root: str) -> DataFrame:
    return rfm_base(Tables(spark, root).gifts)


def rfm_scores_query(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(rfm_base(Tables(spark, root).gifts))


def rfm_segments_query(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segments(Tables(spark, root).gifts)


def donor_country_query(spark: SparkSession, root: str) -> DataFrame:
    return donor_country(Tables(spark, root).gifts)


def segment_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return segment_summary(rfm_segments(Tables(spark, root).gifts))


# ---- reference SQL (DuckDB) for the queries above ----

RFM_BASE_SQL = """
SELECT donor_id, CAST(SUM(donations) AS BIGINT) AS frequency, SUM(aud_revenue) AS monetary,
       CAST(current_date - MAX(dot) AS BIGINT) AS recency
FROM gifts GROUP BY donor_id
"""

RFM_SCORES_SQL = f"""
WITH base AS ({RFM_BASE_SQL}),
q AS (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS qr,
             quantile_cont(frequency, [0.25, 0.5, 0.75]) AS qf,
             quantile_cont(monetary, [0.25, 0.5, 0.75]) AS qm FROM base),
s AS (
  SELECT donor_id, frequency, monetary, recency,
    CAST(CASE WHEN recency IS NULL THEN NULL WHEN recency >= qr[3] THEN 1 WHEN recency >= qr[2] THEN 2
              WHEN recency >= qr[1] THEN 3 ELSE 4 END AS INTEGER) AS r_score,
    CAST(CASE WHEN frequency IS NULL THEN NULL WHEN frequency <= qf[1] THEN 1 WHEN frequency < qf[2] THEN 2
              WHEN frequency < qf[3] THEN 3 ELSE 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN monetary IS NULL THEN NULL WHEN monetary <= qm[1] THEN 1 WHEN monetary < qm[2] THEN 2
              WHEN monetary < qm[3] THEN 3 ELSE 4 END AS INTEGER) AS m_score
  FROM base, q)
SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_code FROM s
"""

DONOR_COUNTRY_SQL = """
SELECT DISTINCT donor_id,
  CASE WHEN nc = 'United Kingdom (UK)' THEN 'United Kingdom'
       WHEN nc = 'United States (US)' THEN 'United States' ELSE nc END AS country
FROM gifts
"""

_SEGMENT_CASE = "CASE " + " ".join(
    f"WHEN rfm_code IN ({', '.join(str(c) for c in codes)}) THEN '{name}'" for name, codes in SEGMENT_CODES
) + " ELSE 'Other' END"

RFM_SEGMENTS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}), c AS ({DONOR_COUNTRY_SQL})
SELECT s.*, {_SEGMENT_CASE} AS segment, c.country FROM s LEFT JOIN c USING (donor_id)
"""

SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT segment, country, COUNT(DISTINCT donor_id) AS donors, CAST(SUM(frequency) AS BIGINT) AS frequency,
       SUM(monetary) AS monetary, AVG(recency) AS avg_recency
FROM seg GROUP BY segment, country
"""
