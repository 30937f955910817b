"""Leaked keys, audited counts and leaders against plain Python over whole tables."""

import datetime as dt
import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_repairs_and_names import listed, rows, tables
from venuetally import schemas
from venuetally.plans import jobs, repair
from venuetally.sources import landing
from venuetally.sources.tables import read_table

FOLDERS = ["odd", "sf0.001"]
DAY = 86_400_000_000_000


@pytest.mark.parametrize("name", FOLDERS)
def test_leaked_keys_are_found_and_purged(spark, data_dir, name, tmp_dir):
    folder = f"{data_dir}/{name}"
    files, responses = (read_table(spark, folder, n) for n in ("snapshots", "responses"))
    # Made-up keys at awkward places.
    strange = "key=key=Aa-1_b&KEY=no key= key=Aa-1_b"
    extra = dt.datetime(2025, 1, 1)
    files = files.unionByName(spark.createDataFrame([("notes.txt", extra, strange)], schemas.SNAPSHOTS))
    holders = defaultdict(lambda: (set(), set(), []))
    search = lambda text: set(re.findall("(?<=key=)[A-Za-z0-9_-]+", text or ""))
    for r in files.collect():
        for key in search(r.value):
            holders[key][0].add(r.path)
            holders[key][2].append(r.modified_at)
    for r in responses.collect():
        for key in search(r.error) | search(r.response):
            holders[key][1].add(r.call_id)
            holders[key][2].append(r.called_at)
    want = [(hashlib.sha256(k.encode()).hexdigest(), len(f), len(c), min(t), max(t)) for k, (f, c, t) in holders.items()]
    found = repair.purge_leaked_keys(files, responses, f"{tmp_dir}/landing", f"{tmp_dir}/log")
    assert rows(found) == sorted(want, key=repr) and {"key", "Aa-1_b"} <= set(holders)
    landed = landing.read_landing(spark, f"{tmp_dir}/landing")
    log = spark.read.parquet(f"{tmp_dir}/log")
    assert {r.path for r in landed.collect()} == {p for f, _, _ in holders.values() for p in f}
    assert landed.where("path = 'notes.txt'").first().value == "key=***=***&KEY=no key= key=***"
    assert log.count() == responses.count() and repair.leaked_keys(landed, log).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_audit_equals_comparing_each_batch(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    places, categories, venues, history = tables(spark, folder, "places", "categories", "venues", "count_history")
    catalog = {p.place_id: p.city for p in places}
    kinds = {(c.place_type, c.rating_filter): c.category for c in categories}
    counts, dates = defaultdict(int), defaultdict(set)
    for (day, place, category), found in listed(venues, catalog, categories).items():
        counts[catalog[place], day, category] += len(found)
    for v in venues:
        if v.place_id in catalog:
            dates[catalog[v.place_id]].add(v.snapshot_date)
    batches = defaultdict(int)
    for r in history:
        if r["count"] is not None and r.city is not None:
            batches[r.ingestion_timestamp, r.city, r.place_type, r.rating_filter] += r["count"]
    gaps = defaultdict(list)
    for (ts, city, kind, least), count in batches.items():
        before = [d for d in dates[city] if (d - dt.date(1970, 1, 1)).days * DAY <= ts]
        if before and (kind, least) in kinds:
            gaps[city, kind, least].append((ts, count - counts[city, max(before), kinds[kind, least]]))
    found = {(r.city, r.place_type, r.rating_filter): r for r in jobs.audit_ingested_counts(spark, folder).collect()}
    assert gaps and found.keys() == gaps.keys()
    for key, all_ in gaps.items():
        only, r = [g for _, g in all_], found[key]
        assert (r.batches, r.matching, r.largest_gap, r.last_gap) == (
            len(only), only.count(0), max(map(abs, only)), max(all_)[1]), key
        assert math.isclose(r.mean_gap, sum(only) / len(only), abs_tol=1e-9)


@pytest.mark.parametrize("name", FOLDERS)
def test_spells_equal_walking_through_the_days(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    leads = defaultdict(dict)
    for r in jobs.daily_metrics_series(spark, folder).where(F.col("excellence_rank") == 1).collect():
        leads[r.place_type, r.day][r.city] = r.excellence_percentage
    want, one = [], dt.timedelta(days=1)
    for (kind, day), cities in leads.items():
        for city in cities:
            if city not in leads.get((kind, day - one), {}):
                last = day
                while city in leads.get((kind, last + one), {}):
                    last += one
                days = [day + i * one for i in range((last - day).days + 1)]
                want.append((kind, city, day, last, len(days), max(leads[kind, d][city] for d in days),
                             any(len(leads[kind, d]) > 1 for d in days)))
    assert want and rows(jobs.leader_spells(spark, folder)) == sorted(want, key=repr)
