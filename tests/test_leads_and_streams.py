from pyspark.sql import functions as F

from funnelcake.plans import leads as ld
from funnelcake.plans import quality as qa
from funnelcake.sources.tables import Tables
from funnelcake.streaming import daily_metrics, lead_changes


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_landing_flatten_gives_every_record(spark, sf001):
    pages = Tables(spark, sf001).lead_pages
    flat = ld.leads_landing_flatten(pages)
    assert flat.count() == pages.select(F.sum(F.size("data"))).first()[0]
    assert "setter" in flat.columns and "fetched_at" in flat.columns


def test_full_load_drops_columns_empty_on_one_status(spark, sf001, scratch_dir):
    full = ld.leads_full_load_query(spark, sf001)
    assert "setter" not in full.columns and "fetched_at" not in full.columns
    assert set(r.lead_status for r in full.select("lead_status").distinct().collect()) == {"active", "archived"}
    written = ld.run_full_load(spark, sf001, f"{scratch_dir}/leads")
    assert written.count() == full.count()


def test_incremental_load_matches_loop_and_is_idempotent(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/leads"
    looped = ld.run_incremental_load(spark, sf001, target)
    declared = ld.leads_incremental_load_query(spark, sf001)
    cols = declared.columns
    assert _rows(looped.select(*cols), cols) == _rows(declared, cols)
    again = ld.run_incremental_load(spark, sf001, target)
    assert again.count() == looped.count()


def test_stream_lead_changes_restart_has_no_duplicates(spark, sf001, scratch_dir):
    out = lead_changes.lead_changes(spark, f"{sf001}/lead_pages.parquet", f"{scratch_dir}/t", f"{scratch_dir}/c")
    n = out.count()
    assert n == out.select(*ld.LEAD_KEY).distinct().count()
    again = lead_changes.lead_changes(spark, f"{sf001}/lead_pages.parquet", f"{scratch_dir}/t", f"{scratch_dir}/c")
    assert again.count() == n
    flat = ld.leads_landing_flatten(Tables(spark, sf001).lead_pages)
    assert n == flat.select(*ld.LEAD_KEY).distinct().count()


def test_stream_daily_metrics_equals_batch(spark, sf001, scratch_dir):
    streamed = daily_metrics.daily_metrics_stream(spark, f"{sf001}/web_events.parquet", f"{scratch_dir}/s",
                                                  f"{scratch_dir}/c")
    batch = qa.daily_export_metrics_query(spark, sf001)
    cols = qa.METRIC_COLUMNS
    def norm(rows):
        return [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows]
    assert norm(_rows(streamed, cols)) == norm(_rows(batch, cols))
    again = daily_metrics.daily_metrics_stream(spark, f"{sf001}/web_events.parquet", f"{scratch_dir}/s",
                                                  f"{scratch_dir}/c")
    assert norm(_rows(again, cols)) == norm(_rows(batch, cols))


def _per_run_load(pages):
    """The incremental load written run by run: stack each fetch date, keep each triple's first run."""
    from functools import reduce
    rows = ld.leads_landing_flatten(pages).withColumn("_run", F.to_date("fetched_at"))
    per_run = [ld.stack_statuses(rows.filter(F.col("_run") == d)).withColumn("_run", F.lit(d))
               for d in ld.fetch_runs(rows)]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), per_run)
    first = stacked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in ld.LEAD_KEY]).agg(F.min("_run").alias("_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in ld.LEAD_KEY]
    joined = stacked.join(first, cond).filter(F.col("_run") == F.col("_first"))
    return joined.select(*[c for c in stacked.columns if c != "_run"])


def test_one_pass_incremental_load_equals_run_by_run(spark, sf001):
    pages = Tables(spark, sf001).lead_pages
    runs = sorted(r[0] for r in pages.select(F.to_date("fetched_at")).distinct().collect())
    # Derived runs: titles blanked on archived pages of the second run (so that run drops
    # the column), a later copy of the first run with owners blanked on active pages and
    # one lead re-dated, and a copy of the archived pages that has no fetch time.
    blank_title = F.transform("data", lambda r: r.withField("title", F.lit(None).cast("string")))
    blank_owner = F.transform("data", lambda r: r.withField("owner_id", F.lit(None).cast("bigint")))
    second = (F.to_date("fetched_at") == F.lit(runs[1])) & (F.col("status") == "archived")
    edited = pages.withColumn("data", F.when(second, blank_title).otherwise(F.col("data")))
    later = (pages.filter(F.to_date("fetched_at") == F.lit(runs[0]))
             .withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 40 DAYS"))
             .withColumn("data", F.when(F.col("status") == "active", blank_owner).otherwise(F.col("data")))
             .withColumn("data", F.transform("data", lambda r: r.withField(
                 "update_time", r["update_time"] + F.expr("INTERVAL 1 DAYS")))))
    undated = pages.filter(F.col("status") == "archived").withColumn("fetched_at", F.lit(None).cast("timestamp"))
    varied = edited.unionByName(later).unionByName(undated)
    got = ld.leads_incremental_load(varied)
    want = _per_run_load(varied)
    assert got.columns == want.columns
    assert "title" in got.columns and "owner_id" in got.columns
    assert _rows(got, got.columns) == _rows(want, want.columns)


def test_longer_refetch_of_one_day_keeps_all_records(spark, sf001):
    pages = Tables(spark, sf001).lead_pages
    # A second fetch of the same day whose pages go on behind the first fetch's last one.
    later = pages.withColumn("additional_data", F.struct(F.struct(
        F.lit(500).cast("bigint").alias("start"), F.lit(500).cast("bigint").alias("limit"),
        F.lit(True).alias("more_items_in_collection"), F.lit(1000).cast("bigint").alias("next_start")
    ).alias("pagination")))
    both = pages.union(later)
    assert ld.leads_landing_flatten(both).count() == 2 * ld.leads_landing_flatten(pages).count()
    assert ld.incomplete_runs(both).count() == pages.select("status", F.to_date("fetched_at")).distinct().count()


def test_column_first_filled_later_is_added_to_the_table(spark, scratch_dir):
    # Made-up leads: the second load brings a column that the first one did not have.
    first = spark.createDataFrame([("1", 1, "a")], "id string, person_id long, update_time string")
    second = spark.createDataFrame([("1", 1, "a", "x"), ("2", None, "b", "mail")],
                                   "id string, person_id long, update_time string, utm_source_lead string")
    target = f"{scratch_dir}/leads"
    assert ld.append_new_leads(spark, first, target) == 1
    assert ld.append_new_leads(spark, second, target) == 1
    assert ld.append_new_leads(spark, second, target) == 0
    rows = {r.id: r.utm_source_lead for r in ld.read_leads(spark, target).collect()}
    assert rows == {"1": None, "2": "mail"}


def test_streams_read_a_folder_in_several_batches(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    for name, rows in (("web_events", tables.web_events), ("lead_pages", tables.lead_pages)):
        rows.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    metrics = daily_metrics.daily_metrics_stream(spark, f"{scratch_dir}/web_events.parquet", f"{scratch_dir}/m",
                                                 f"{scratch_dir}/mc", files_per_batch=1)
    assert metrics.agg(F.sum("users")).first() == qa.daily_export_metrics_query(spark, sf001).agg(F.sum("users")).first()
    changes = lead_changes.lead_changes(spark, f"{scratch_dir}/lead_pages.parquet", f"{scratch_dir}/l",
                                        f"{scratch_dir}/lc", files_per_batch=1)
    assert changes.count() == ld.leads_landing_flatten(tables.lead_pages).select(*ld.LEAD_KEY).distinct().count()


def test_reading_the_metrics_does_not_grow_with_the_batches(spark, sf0001, scratch_dir):
    events = Tables(spark, sf0001).web_events
    events.repartition(12).write.parquet(f"{scratch_dir}/web_events.parquet")
    for batches, files in (("few", 12), ("many", 1)):
        metrics = daily_metrics.daily_metrics_stream(spark, f"{scratch_dir}/web_events.parquet", f"{scratch_dir}/{batches}",
                                                     f"{scratch_dir}/{batches}-checkpoint", files_per_batch=files)
        got = {r["date"]: r for r in metrics.collect()}
        expected = {r["date"]: r for r in qa.daily_export_metrics(events).collect()}
        assert {d: r["users"] for d, r in got.items()} == {d: r["users"] for d, r in expected.items()}
        assert all(abs((r["revenue"] or 0) - (expected[d]["revenue"] or 0)) < 1e-6 for d, r in got.items())
        stored = spark.read.parquet(f"{scratch_dir}/{batches}/keys")
        assert stored.select("batch_id").distinct().count() <= 2


def test_a_repeated_batch_does_not_count_twice(spark, scratch_dir):
    rows = lambda *keys: spark.createDataFrame([("2024-01-01", "users", k) for k in keys], "date string, metric string, key string")
    write = daily_metrics._add_to_totals(f"{scratch_dir}/keys", F.count("*").cast("double"))
    as_date = lambda df: df.withColumn("date", F.to_date("date"))
    for batch, keys in ((0, "ab"), (1, "cde"), (1, "cde"), (2, ""), (3, "f"), (3, "f")):
        write(as_date(rows(*keys)), batch)
    assert [r["value"] for r in daily_metrics._latest(spark, f"{scratch_dir}/keys").collect()] == [6.0]


def test_lead_changes_keep_the_earliest_fetch_in_any_order(spark, sf0001, scratch_dir):
    pages = Tables(spark, sf0001).lead_pages
    runs = [r[0] for r in pages.select(F.to_date("fetched_at")).distinct().orderBy(F.desc(F.to_date("fetched_at"))).collect()]
    expected = lead_changes.earliest_per_lead(ld.leads_landing_flatten(pages, keep_page_key=True)).select(
        *lead_changes.CHANGE_COLUMNS)
    # The latest fetch lands first; each later landing brings earlier records of the same leads.
    for number, run in enumerate(runs):
        pages.where(F.to_date("fetched_at") == F.lit(run)).withColumn(
            "data", F.transform("data", lambda r: r.withField("value", F.struct(F.lit(float(number)).alias("amount"),
                                                                               F.lit("EUR").alias("currency")))))\
            .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lead_pages.parquet")
        got = lead_changes.lead_changes(spark, f"{scratch_dir}/lead_pages.parquet", f"{scratch_dir}/t", f"{scratch_dir}/c")
    assert got.count() == expected.count()
    last = {r["value_amount"]: r["count"] for r in got.groupBy("value_amount").count().collect()}
    first_run = ld.leads_landing_flatten(pages.where(F.to_date("fetched_at") == F.lit(runs[-1])))
    assert last[float(len(runs) - 1)] == first_run.select(*ld.LEAD_KEY).distinct().count()
