"""Campaign lift on funnel stages: feature vectors, observed stage rates, and the
lift of a treated campaign over a control, estimated separately for kinds of users.

The lift estimate has two steps:

1. users are split into 3 folds by a hash of their id, and for each fold logistic
   models fitted on the other folds predict how likely such a user is to reach a
   stage and to be treated;
2. honest causal trees look for groups of users in which being treated more than
   expected goes with reaching the stage more often than expected.

Covariates are the six acquisition categoricals only; later stage durations
are outcomes, not inputs.  Estimates are joined to users by key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.causal_trees import honest_effects
from funnelcake.operators.fitting import fit_concurrently
from funnelcake.operators.quantiles import grouped_quantiles
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.tables import Tables

CATEGORICALS = ["device_category", "os", "city", "landing_page_path", "source", "medium"]
DURATIONS = ["days_ad_to_stage2", "days_stage2_to_stage4", "days_stage4_to_stage6"]
STAGES = [2, 4, 6]
TREATED = "spring_video_test"
CONTROL = "always_on_search"
FOLDS = 3
HASHED = 4096


def _encoders(cols: list[str]):
    """One indexer for all columns, whose last index stands for NULL and unseen values, and their one-hot encoder."""
    indexer = StringIndexer(inputCols=cols, outputCols=[f"{c}_index" for c in cols], handleInvalid="keep",
                            stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                            dropLast=False)
    return indexer, encoder


def funnel_feature_vectors(users: DataFrame) -> DataFrame:
    """Indexed and one-hot categories, imputed durations with missing flags, and a treatment index.

    Indexes follow descending frequency (ties by value); NULL and unseen
    values share the last index.
    """
    filled = users.withColumns({
        **{f"missing_{d}": F.col(d).isNull().cast("int") for d in DURATIONS},
        **{f"{d}_filled": F.coalesce(F.col(d), F.lit(0.0)) for d in DURATIONS}})
    indexer, encoder = _encoders(CATEGORICALS)
    treatment = StringIndexer(inputCol="campaign_name", outputCol="treatment_index",
                              stringOrderType="frequencyDesc", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICALS] + [f"{d}_filled" for d in DURATIONS]
                                + [f"missing_{d}" for d in DURATIONS], outputCol="features")
    model = Pipeline(stages=[indexer, encoder, treatment, assembler]).fit(filled)
    out = model.transform(filled)
    return out.select(
        "user_pseudo_id", "campaign_name", F.col("treatment_index").cast("int"),
        *[F.col(f"{c}_index").cast("int").alias(f"{c}_index") for c in ("device_category", "os", "city")],
        F.col("days_ad_to_stage2_filled").alias("days_ad_to_stage2"), "missing_days_ad_to_stage2",
        vector_to_array("features").alias("features"))


def campaign_lift_summary(users: DataFrame, control: str = CONTROL) -> DataFrame:
    """Observed stage reach rates per campaign and their difference from the control campaign."""
    # A struct is never NULL, so users without a campaign keep their group in the join.
    campaign = F.struct("campaign_name").alias("campaign")
    rates = users.groupBy(campaign).agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(f"reached_stage_{k}").alias(f"rate_{k}") for k in STAGES])
    days = users.select(campaign, F.col("days_ad_to_stage2").cast("double").alias("days"))
    per = rates.join(grouped_quantiles(days, "campaign", "days", [0.5]), "campaign", "left").select(
        "campaign.campaign_name", "users", *[f"rate_{k}" for k in STAGES],
        F.col("quantiles")[0].alias("median_days_ad_to_stage2"))
    ctrl = per.filter(F.col("campaign_name") == control).select(
        *[F.col(f"rate_{k}").alias(f"_c{k}") for k in STAGES])
    joined = per.join(F.broadcast(ctrl), how="left")
    return joined.select("campaign_name", "users", *[f"rate_{k}" for k in STAGES],
                         *[(F.col(f"rate_{k}") - F.col(f"_c{k}")).alias(f"diff_{k}") for k in STAGES],
                         "median_days_ad_to_stage2")


def _with_expected(users: DataFrame, labels: list[str], parallelism: int) -> DataFrame:
    """Add ``expected<label>``, the probability of each label for such a user, by a model fitted without the user's fold.

    Categories are hashed, so none of their values is listed anywhere.
    """
    hashed = FeatureHasher(inputCols=CATEGORICALS, outputCol="x", numFeatures=HASHED).transform(users)
    jobs = [(LogisticRegression(featuresCol="x", labelCol=label, regParam=0.01, maxIter=100, probabilityCol="_p",
                                rawPredictionCol="_raw", predictionCol="_predicted"), hashed.where(F.col("fold") != fold))
            for label in labels for fold in range(FOLDS)]
    models = fit_concurrently(jobs, parallelism)
    for label in labels:
        expected = F.lit(None).cast("double")
        for fold in range(FOLDS):
            hashed = models.pop(0).transform(hashed).withColumn(f"_{fold}", vector_to_array("_p")[1]).drop(
                "_p", "_raw", "_predicted")
            expected = F.when(F.col("fold") == fold, F.col(f"_{fold}")).otherwise(expected)
        hashed = hashed.withColumn(f"expected{label}", expected).drop(*[f"_{fold}" for fold in range(FOLDS)])
    return hashed.drop("x")


def stage_lift_estimates(users: DataFrame, treated: str = TREATED, control: str = CONTROL,
                         parallelism: int = 4) -> DataFrame:
    """Per user of the two campaigns: estimated lift on reaching stages 2, 4 and 6.

    All models of expected outcomes are independent and fitted as concurrent Spark jobs.
    """
    ensure_checkpoint_dir(users.sparkSession)
    pair = (users.where(F.col("campaign_name").isin(treated, control))
            .select("user_pseudo_id", "campaign_name", *CATEGORICALS,
                    F.pmod(F.xxhash64("user_pseudo_id"), F.lit(FOLDS)).cast("int").alias("fold"),
                    (F.col("campaign_name") == treated).cast("double").alias("_treated"),
                    *[F.col(f"reached_stage_{k}").cast("double").alias(f"_stage_{k}") for k in STAGES]).checkpoint())
    labels = ["_treated", *[f"_stage_{k}" for k in STAGES]]
    expected = _with_expected(pair, labels, parallelism)
    left = expected.select("user_pseudo_id", "fold", *CATEGORICALS, *[
        (F.col(label) - F.col(f"expected{label}")).alias(label.replace("_stage", "lift_stage")) for label in labels])
    lifts = [f"lift_stage_{k}" for k in STAGES]
    effects = honest_effects(left, "user_pseudo_id", "fold", CATEGORICALS, "_treated", lifts)
    return pair.select("user_pseudo_id", "campaign_name").join(effects, "user_pseudo_id").select(
        "user_pseudo_id", "campaign_name", *lifts)


def run_stage_lift(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Estimate lifts and overwrite the lift table at ``target``."""
    from funnelcake.sources.sinks import overwrite_table
    overwrite_table(stage_lift_estimates(Tables(spark, root).funnel_users), target)
    return spark.read.parquet(target)


# ---- entries reading the raw tables under ``root`` ----

def funnel_feature_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    return funnel_feature_vectors(Tables(spark, root).funnel_users)


def stage_lift_estimates_query(spark: SparkSession, root: str) -> DataFrame:
    return stage_lift_estimates(Tables(spark, root).funnel_users)


def campaign_lift_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return campaign_lift_summary(Tables(spark, root).funnel_users)


# ---- reference SQL (DuckDB) ----

CAMPAIGN_LIFT_SUMMARY_SQL = """
WITH p AS (SELECT campaign_name, count(*) AS users, avg(reached_stage_2) AS rate_2, avg(reached_stage_4) AS rate_4,
                  avg(reached_stage_6) AS rate_6, median(days_ad_to_stage2) AS median_days_ad_to_stage2
           FROM funnel_users GROUP BY campaign_name),
c AS (SELECT rate_2 AS c2, rate_4 AS c4, rate_6 AS c6 FROM p WHERE campaign_name = 'always_on_search')
SELECT campaign_name, users, rate_2, rate_4, rate_6, rate_2 - c2 AS diff_2, rate_4 - c4 AS diff_4,
       rate_6 - c6 AS diff_6, median_days_ad_to_stage2
FROM p LEFT JOIN c ON true
"""
