"""Job forms: results written to tables / CSV and read back, reruns leaving one copy."""

from pyspark.sql import functions as F

from funnelcake.plans import event_sources, lift, rfm


def test_event_sources_job_writes_partitioned_table(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/event_sources"
    first = event_sources.run_build_event_sources(spark, sf0001, target).count()
    again = event_sources.run_build_event_sources(spark, sf0001, target).count()
    assert first == again == event_sources.build_event_sources_query(spark, sf0001).count()


def test_segment_job_overwrites(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/segments"
    rfm.run_rfm_segments(spark, sf0001, target)
    out = rfm.run_rfm_segments(spark, sf0001, target)
    assert spark.read.parquet(target).count() == out.count()


def test_lift_job_joins_by_key(spark, sf0001, scratch_dir):
    out = lift.run_stage_lift(spark, sf0001, f"{scratch_dir}/lift")
    users = lift.Tables(spark, sf0001).funnel_users.filter(F.col("campaign_name").isin(lift.TREATED, lift.CONTROL))
    assert out.join(users, ["user_pseudo_id", "campaign_name"], "left_anti").count() == 0
    assert out.count() == users.count()
