"""CRM leads: flatten landed API pages, full load of the latest fetch, and the
incremental load that appends only new or changed leads.

Landed pages carry up to 500 lead records each plus their pagination
envelope.  Every landed record is loaded; the pagination only tells whether a
fetch run (status and fetch date) is complete (``incomplete_runs``).

Plan shape.  Records are exploded with ``inline`` (no Python); run bounds,
first appearance of a lead triple and column fill checks are aggregates.
The incremental result is declarative: a row of run k is appended exactly
when k is the first run in which its (id, person_id, update_time) triple
appears, so the whole history is one aggregate and one join rather than a
loop of appends.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcake.operators.frames import null_safe_anti_join
from funnelcake.session import ensure_checkpoint_dir
from funnelcake.sources.tables import Tables

# Custom lead fields of the CRM, keyed by their field hash, with readable names.
CUSTOM_FIELDS = {
    "f3a91c0e7b2d4e5f8a6c1b0d9e2f3a4b5c6d7e8f": "lead_source",
    "0b7e2d9c4a1f6e3b8d5c2a9f0e7b4d1c6a3f8e5b": "utm_source_lead",
    "9c4e1b7a2d8f5c0e3b6a9d2f7c4e1b8a5d0f3c6e": "utm_medium_lead",
    "2e8b5d1f7a4c0e6b3d9f2a8c5e1b7d4a0f6c3e9b": "utm_campaign_lead",
    "7d1a4f8c2e6b0d3f9a5c1e7b4d0a8f2c6e3b9d5a": "setter",
}

LEAD_KEY = ["id", "person_id", "update_time"]

FLAT_COLUMNS = ["id", "person_id", "title", "update_time", "add_time", "label_ids", "value_amount", "value_currency",
                "owner_id", "source_name", *CUSTOM_FIELDS.values(), "lead_status", "fetched_at"]


def incomplete_runs(pages: DataFrame) -> DataFrame:
    """Fetch runs (status, fetch date) whose last landed page says that more items follow.

    A report only: the records that did land are loaded whether or not their run was complete.
    """
    page = F.struct(F.col("additional_data.pagination.start").alias("start"),
                    F.col("additional_data.pagination.more_items_in_collection").alias("more"))
    return (pages.groupBy("status", F.to_date("fetched_at").alias("run"))
            .agg(F.max(page).alias("last"), F.count(F.lit(1)).alias("pages"))
            .filter("last.more").select("status", "run", "pages", F.col("last.start").alias("last_start")))


def leads_landing_flatten(pages: DataFrame, keep_page_key: bool = False) -> DataFrame:
    """One flat row per lead record, tagged with status and fetch time (and page key if asked)."""
    records = pages.select("page_key", "status", "fetched_at", F.inline("data"))
    return records.select(
        *(["page_key"] if keep_page_key else []),
        "id", "person_id", "title", "update_time", "add_time",
        F.array_join("label_ids", ",").alias("label_ids"),
        F.col("value.amount").alias("value_amount"), F.col("value.currency").alias("value_currency"),
        "owner_id", "source_name",
        *[F.col(f"`{k}`").alias(v) for k, v in CUSTOM_FIELDS.items()],
        F.col("status").alias("lead_status"), "fetched_at")


def _filled_columns(rows: DataFrame, candidates: list[str]) -> dict:
    """Per status: the candidate columns holding at least one non-NULL value (one small aggregate)."""
    counts = rows.groupBy("lead_status").agg(*[F.count(F.col(c)).alias(c) for c in candidates]).collect()
    return {r["lead_status"]: {c for c in candidates if r[c] > 0} for r in counts}


def _common_filled(filled: dict, candidates: list[str]) -> list[str]:
    """Candidate columns filled under every status present (none when no status is present)."""
    return [c for c in candidates if filled and all(c in cols for cols in filled.values())]


def _stack_candidates() -> list[str]:
    return [c for c in FLAT_COLUMNS if c not in ("lead_status", "fetched_at")]


def stack_statuses(rows: DataFrame) -> DataFrame:
    """Stack the status sets of one run on their common filled columns (fetch time dropped)."""
    candidates = _stack_candidates()
    keep = _common_filled(_filled_columns(rows, candidates), candidates)
    return rows.select(*keep, "lead_status")


def latest_run(rows: DataFrame) -> DataFrame:
    """Rows whose fetch date is the latest fetch date of their status."""
    latest = rows.groupBy("lead_status").agg(F.max(F.to_date("fetched_at")).alias("_latest"))
    return rows.join(latest, "lead_status").filter(F.to_date("fetched_at") == F.col("_latest")).drop("_latest")


def leads_full_load(pages: DataFrame) -> DataFrame:
    """Leads of the latest fetch run, active and archived stacked on common filled columns."""
    return stack_statuses(latest_run(leads_landing_flatten(pages)))


def fetch_runs(rows: DataFrame) -> list:
    """Fetch dates in order (a short list: one entry per landed fetch run)."""
    return [r[0] for r in rows.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d").collect()]


def leads_incremental_load(pages: DataFrame) -> DataFrame:
    """The lead table after loading every fetch run in date order, appending only new triples.

    Equal to running the per-run load (stack the run's statuses on their
    common filled columns, append triples not seen before) once per fetch
    date, but planned as one pass: a single grouped count per (run, status)
    decides which columns each run keeps (runs x statuses rows reach the
    driver), every row blanks the columns its run drops, and each lead triple
    keeps the rows of the first run that brought it.  The landed pages are
    read once, not once per run.  Columns come in the order the stacked runs
    introduce them; rows without a fetch time belong to no run.
    """
    rows = leads_landing_flatten(pages).withColumn("_run", F.to_date("fetched_at"))
    candidates = _stack_candidates()
    counts = (rows.groupBy("_run", "lead_status")
              .agg(*[F.count(F.col(c)).alias(c) for c in candidates]).collect())
    if not counts:
        return stack_statuses(rows.drop("_run"))
    filled_by_run: dict = {}
    for r in counts:
        filled_by_run.setdefault(r["_run"], {})[r["lead_status"]] = {c for c in candidates if r[c] > 0}
    runs = sorted(filled_by_run, key=lambda d: (d is not None, d))
    # A run without a fetch date selects no rows, so it keeps no columns.
    keep_by_run = {d: (_common_filled(filled_by_run[d], candidates) if d is not None else []) for d in runs}
    order: list[str] = []
    for d in runs:
        for c in [*keep_by_run[d], "lead_status", "_run"]:
            if c not in order:
                order.append(c)
    dated = rows.filter(F.col("_run").isNotNull())

    def kept(c: str):
        if c in ("lead_status", "_run"):
            return F.col(c)
        keepers = [d for d in runs if d is not None and c in keep_by_run[d]]
        return F.when(F.col("_run").isin(keepers), F.col(c)).alias(c)

    stacked = dated.select(*[kept(c) for c in order])
    first = stacked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in LEAD_KEY]).agg(F.min("_run").alias("_first"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in LEAD_KEY]
    joined = stacked.join(first, cond).filter(F.col("_run") == F.col("_first"))
    return joined.select(*[c for c in stacked.columns if c != "_run"])


def read_leads(spark: SparkSession, target: str) -> DataFrame:
    """The lead table with the columns of all its loads."""
    return spark.read.option("mergeSchema", True).parquet(target)


def append_new_leads(spark: SparkSession, run_rows: DataFrame, target: str) -> int:
    """Append the rows of one fetch run whose lead triple is not yet in ``target``.

    Creates the target from the run when it does not exist; appends nothing
    (and writes nothing) when no row is new, so rerunning a run is a no-op.
    Columns that the table doesn't have yet are added with the new rows and
    are NULL on older ones; read the table with ``read_leads``.  Returns the
    number of rows appended.
    """
    from funnelcake.sources.sinks import append_table, overwrite_table, target_exists
    if not target_exists(spark, target):
        overwrite_table(run_rows, target)
        return run_rows.count()
    ensure_checkpoint_dir(spark)
    new = null_safe_anti_join(run_rows, read_leads(spark, target), LEAD_KEY).checkpoint()
    n = new.count()
    if n:
        append_table(new, target)
    return n


def run_incremental_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load every landed fetch run into ``target`` in date order."""
    rows = leads_landing_flatten(Tables(spark, root).lead_pages).withColumn("_run", F.to_date("fetched_at"))
    for d in fetch_runs(rows):
        append_new_leads(spark, stack_statuses(rows.filter(F.col("_run") == d).drop("_run")), target)
    return read_leads(spark, target)


def run_full_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Create/overwrite the lead table from the latest fetch run."""
    from funnelcake.sources.sinks import overwrite_table
    overwrite_table(leads_full_load(Tables(spark, root).lead_pages), target)
    return spark.read.parquet(target)


# ---- entries reading the raw tables under ``root`` ----

def leads_landing_flatten_query(spark: SparkSession, root: str) -> DataFrame:
    return leads_landing_flatten(Tables(spark, root).lead_pages)


def leads_full_load_query(spark: SparkSession, root: str) -> DataFrame:
    return leads_full_load(Tables(spark, root).lead_pages)


def leads_incremental_load_query(spark: SparkSession, root: str) -> DataFrame:
    return leads_incremental_load(Tables(spark, root).lead_pages)
