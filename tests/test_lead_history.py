"""Lead versions over fetch runs, against a plain loop and added run by run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelcake.plans import lead_history as lh
from funnelcake.sources.tables import SCHEMAS, Tables


def by_loop(pages, versions):
    days = sorted({r[0] for r in pages.select(F.to_date("fetched_at")).collect()})
    held = {day: set() for day in days}
    for row in versions.collect():
        held[row["run"]].add(tuple(row)[:4])
    rows, opened, seen, before = [], {}, set(), set()
    for day in days:
        for version in [v for v in opened if v not in held[day]]:
            rows.append((*version, opened[version][0], day, False, opened.pop(version)[1]))
        ids = {v[0] for v in held[day]}
        for version in held[day] - opened.keys():
            kind = "new" if version[0] not in seen else "changed" if version[0] in before else "returned"
            opened[version] = day, kind
        seen, before = seen | ids, ids
    return sorted([*rows, *((*v, start, None, True, kind) for v, (start, kind) in opened.items())], key=str)


@pytest.fixture()
def gapped(spark, sf0001):
    """The landed pages with leads that vanish for a run, and one more run at the end."""
    pages = Tables(spark, sf0001).lead_pages
    days = [r[0] for r in pages.select(F.to_date("fetched_at")).distinct().orderBy(F.to_date("fetched_at")).collect()]
    gone = (F.to_date("fetched_at") == F.lit(days[1]))
    kept = F.filter("data", lambda lead: ~gone | (F.crc32(lead["id"]) % 3 != 0))
    later = pages.where(F.to_date("fetched_at") == F.lit(days[0])).withColumn(
        "fetched_at", F.lit(dt.datetime.combine(days[-1] + dt.timedelta(days=5), dt.time())))
    return pages.withColumn("data", kept).unionByName(later)


def result(history):
    return sorted(map(tuple, history.collect()), key=str)


def test_history_equals_a_loop(spark, odd, gapped):
    for pages in (gapped, Tables(spark, odd).lead_pages):
        expected = by_loop(pages, lh.lead_versions(pages))
        assert result(lh.lead_history(pages)) == expected
    assert {r["change"] for r in lh.lead_history(gapped).collect()} == {"new", "changed", "returned"}
    assert lh.lead_history(spark.createDataFrame([], SCHEMAS["lead_pages"])).count() == 0


def test_runs_added_one_by_one_give_the_same_history(spark, gapped, scratch_dir):
    days = sorted({r[0] for r in gapped.select(F.to_date("fetched_at")).collect()})
    for number in (1, 2, 2, len(days), len(days)):
        root = f"{scratch_dir}/{number}"
        gapped.where(F.to_date("fetched_at") <= F.lit(days[number - 1])).write.mode("overwrite").parquet(
            f"{root}/lead_pages.parquet")
        stored = lh.run_lead_history(spark, root, f"{scratch_dir}/history")
        assert result(stored) == result(lh.lead_history_query(spark, root))
