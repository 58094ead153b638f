"""Approximate, graph and model queries against exact or brute-force answers on the landed tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnout.operators import model as md
from turnout.plans import queries
from turnout.plans.data import AttendanceData


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_tags_per_city(spark, folder):
    d = AttendanceData(spark, folder)
    exact = {
        r[0]: r[1]
        for r in d.activity.select("cityid", F.explode_outer("tagids").alias("t"))
        .groupBy("cityid").agg(F.count_distinct("t")).collect()
    }
    got = {r[0]: r[1] for r in queries.approx_distinct_tags_per_city(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[c], exact[c]) for c in exact)


def test_distinct_keywords_per_city(spark, folder):
    exact = {r[0]: r[1] for r in queries.city_keywords(spark, folder).groupBy("cityid").count().collect()}
    got = {r[0]: r[1] for r in queries.approx_distinct_keywords_per_city(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[c], exact[c]) for c in exact)


def test_quantiles_rank_error(spark, folder):
    d = AttendanceData(spark, folder)
    from turnout.operators.events import with_event_time

    e = with_event_time(d.current_events).where(F.col("attending_count").isNotNull() & F.col("day").isNotNull())
    values = {r[0]: sorted(r[1]) for r in e.groupBy("day").agg(F.collect_list("attending_count")).collect()}
    for r in queries.approx_event_attendance_quantiles(spark, folder).collect():
        vs = values[r["day"]]
        assert r["n"] == len(vs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            if len(vs) <= 100:
                assert v == vs[math.ceil(q * len(vs)) - 1]
            else:
                lo = vs.index(v) + 1
                hi = len(vs) - vs[::-1].index(v)
                assert lo - 0.01 * len(vs) <= q * len(vs) <= hi + 0.01 * len(vs)


def test_top_keywords_are_the_heaviest(spark, folder):
    d = AttendanceData(spark, folder)
    n_rows = d.activity.count()
    exact = {r["keyword"]: r["row_count"] for r in queries.keyword_national_summary(spark, folder).collect()}
    got = {r["keyword"]: r["rows_est"] for r in queries.approx_top_keywords(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    assert all(abs(got[k] - exact[k]) <= 0.001 * n_rows for k in got)
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    assert all(k in got for k, v in exact.items() if v > twentieth + 0.002 * n_rows)


def test_components_match_union_find(spark, folder):
    lists = [list(r["keywords"]) for r in AttendanceData(spark, folder).clean_tags.collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for kws in lists:
        for k in kws:
            parent.setdefault(k, k)
        for k in kws[1:]:
            a, b = find(kws[0]), find(k)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = defaultdict(list)
    for k in parent:
        groups[find(k)].append(k)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (smallest, len(members))
    got = {r["keyword"]: (r["component"], r["size"]) for r in queries.keyword_cooccurrence_components(spark, folder).collect()}
    assert got == want


def test_model_predicts_every_held_out_event(spark, folder):
    d = AttendanceData(spark, folder)
    preds = queries.event_attendance_model(spark, folder)
    history = d.table("event_history")
    feats = md.event_features(history, d.current_places).where("y is not null")
    test_ids = {r[0] for r in feats.where(md.is_test_event()).select("event_id").collect()}
    got = {r["event_id"]: r["predicted"] for r in preds.collect()}
    assert set(got) == test_ids
    assert all(v >= 0 for v in got.values())
    q = md.model_quality(history, d.current_places, preds).first()
    assert q["test_events"] == len(test_ids)
    assert q["model_mae"] <= 0.75 * q["median_mae"], q


def test_imputation_covers_exactly_the_keywords_without_venues(spark, folder):
    d = AttendanceData(spark, folder)
    att = {(r[0], r[1]): r[2] for r in d.keyword_attendance.collect()}
    known = {(r[0], r[1]) for r in d.known_city_keywords.collect()}
    got = {(r["cityid"], r["keyword"]): (r["estimated_attendance"], r["basis"]) for r in
           queries.keyword_attendance_imputation(spark, folder).collect()}
    assert set(got) == known - set(att)
    by_kw = defaultdict(list)
    for (_, k), v in att.items():
        by_kw[k].append(v)
    for (c, k), (est, basis) in got.items():
        if k in by_kw:
            vs = sorted(by_kw[k])
            assert basis == "keyword" and est == vs[math.ceil(0.5 * len(vs)) - 1]
        else:
            assert basis in ("city", "global") and est >= 0
