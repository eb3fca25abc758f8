import random

from pyspark.sql import functions as F

from funnelcake.plans import lift
from funnelcake.sources.tables import Tables


def test_campaign_summary_matches_sql(spark, odd, matches_sql):
    matches_sql(lift.campaign_lift_summary_query(spark, odd), odd, lift.CAMPAIGN_LIFT_SUMMARY_SQL)


def test_feature_vectors(spark, sf001):
    users = Tables(spark, sf001).funnel_users
    out = lift.funnel_feature_vectors(users)
    assert out.count() == users.count()
    top = users.groupBy("campaign_name").count().orderBy(F.desc("count"), "campaign_name").first()[0]
    assert out.filter(F.col("treatment_index") == 0).select("campaign_name").distinct().first()[0] == top
    assert out.filter((F.col("missing_days_ad_to_stage2") == 1) & (F.col("days_ad_to_stage2") != 0)).count() == 0
    categories = sum(users.select(c).filter(F.col(c).isNotNull()).distinct().count() + 1 for c in lift.CATEGORICALS)
    assert [r.n for r in out.select(F.size("features").alias("n")).distinct().collect()] == [categories + 6]


def test_stage_lift_recovers_observed_difference(spark, sf001):
    users = Tables(spark, sf001).funnel_users
    est = lift.stage_lift_estimates(users)
    pair = users.filter(F.col("campaign_name").isin(lift.TREATED, lift.CONTROL))
    assert est.count() == pair.count() == est.select("user_pseudo_id").distinct().count()
    summary = {r.campaign_name: r for r in lift.campaign_lift_summary(users).collect()}
    means = est.agg(*[F.avg(f"lift_stage_{k}").alias(str(k)) for k in lift.STAGES]).first()
    for k in lift.STAGES:
        observed = summary[lift.TREATED][f"diff_{k}"]
        assert abs(means[str(k)] - observed) <= 0.03, (k, means[str(k)], observed)


def made_up_users(spark, effect):
    """Made-up users of two campaigns; ``effect`` adds to the chance of those on phones in one city."""
    dice = random.Random(9)
    rows = []
    for i in range(24_000):
        city, device, treated = dice.choice(["Lyon", "Graz", "Cork", None]), dice.choice(["mobile", "desktop"]), i % 2
        chance = 0.3 + 0.1 * (device == "mobile") + effect * treated * (city == "Lyon" and device == "mobile")
        reached = int(dice.random() < chance)
        rows.append((f"u{i}", lift.TREATED if treated else lift.CONTROL, device, dice.choice(["iOS", "Linux"]), city,
                     f"/page/{dice.randint(0, 300)}", dice.choice(["ads", "mail"]), "cpc", reached, 0, reached))
    return spark.createDataFrame(rows, "user_pseudo_id string, campaign_name string, device_category string, os string, "
                                       "city string, landing_page_path string, source string, medium string, "
                                       "reached_stage_2 int, reached_stage_4 int, reached_stage_6 int")


def test_an_effect_in_one_combination_is_found_there_only(spark):
    users = made_up_users(spark, 0.4)
    means = lift.stage_lift_estimates(users).join(users.drop("campaign_name"), "user_pseudo_id").groupBy(
        "city", "device_category").agg(F.avg("lift_stage_2").alias("two"), F.avg("lift_stage_4").alias("four")).collect()
    assert len(means) == 8
    for row in means:
        planted = 0.4 if (row["city"], row["device_category"]) == ("Lyon", "mobile") else 0
        assert abs(row["two"] - planted) < 0.07, row
        assert abs(row["four"]) < 0.01


def test_no_effect_stays_one_group(spark):
    spread = lift.stage_lift_estimates(made_up_users(spark, 0)).agg(
        F.max(F.abs("lift_stage_2")), F.count_distinct("lift_stage_2")).first()
    assert spread[0] < 0.06 and spread[1] <= 12
