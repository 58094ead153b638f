"""Skewed inputs built here -- one city with a third of the rows, one tag in every row,
one venue with most events -- give the same answers as plain Python."""

import datetime as dt
import hashlib
import math
import random

from pyspark.sql import functions as F

from turnout.operators import dictionaries as dic
from turnout.operators import events as ev
from turnout.operators import places as pl
from turnout.operators.placeholder import placeholder_attendance
from turnout.operators.report import ReportInputs, build_report

R = 6371000.0


def _made_up_tables(rnd):
    # Every table here is made up for the test.
    words = ["jazz", "rock", "food", "Cars", "cars", "hall", "park", "bar", "café", "*"]
    tags = [(t, ",".join(rnd.sample(words, 3)) + (",mp3" if t % 5 == 0 else ""), t) for t in range(1, 40)]
    tags.append((0, "hall,jazz", 100))  # the tag present in every row
    cities = [(c, f"C{c}", "ST", 40.0 + c * 0.01, -74.0 + c * 0.01, 400.0 + c) for c in range(1, 12)]
    rows = []
    t0 = dt.datetime(2015, 9, 1)
    for i in range(3000):
        city = 1 if i % 3 == 0 else rnd.randint(2, 12)  # city 12 is unknown
        date = 1441065600 + 86400 * rnd.randint(0, 30)
        ids = [0] + rnd.sample(range(1, 45), rnd.randint(0, 6))
        rows.append((city, date, ids, t0 + dt.timedelta(seconds=i)))
    venues = [
        (1000 + v, rnd.choice(["Jazz Hall", "Rock Park", "Food Bar", "Cars Café", None]), "x",
         40.0 + rnd.uniform(-0.3, 0.4), -74.0 + rnd.uniform(-0.3, 0.4))
        for v in range(400)
    ]
    events = []
    for e in range(6000):
        place = 1000 if e % 2 == 0 else 1000 + rnd.randint(0, 420)  # venue 1000 holds half
        events.append((place, e, "ev", rnd.choice([None, rnd.randint(0, 500)]), "2015-10-01T10:00:00+0000",
                       t0 + dt.timedelta(seconds=e % 7)))
    return tags, cities, rows, venues, events


def test_skewed_report_with_placeholder_matches_python(spark):
    rnd = random.Random(3)
    tags, cities, rows, _, _ = _made_up_tables(rnd)
    tag_df = spark.createDataFrame(tags, "id long, keywords string, line_no long")
    city_df = spark.createDataFrame(cities, "id int, name string, state string, latitude double, longitude double, area double")
    act = spark.createDataFrame(rows, "cityid int, date int, tagids array<bigint>, loaded_at timestamp")
    inputs = ReportInputs(act, dic.clean_tag_keywords(dic.load_tags(tag_df)))
    known = city_df.select(F.col("id").alias("cityid"))
    report = build_report(inputs, placeholder_attendance(inputs.city_keywords, known), known)
    got = sorted((r[0], r[1], r[2], tuple((p[0], p[1]) for p in r[3])) for r in report.collect())

    kw = {}
    for t, k, _ in tags:
        kw[t] = [x for x in k.split(",") if x == "*" or (len(x) >= 3 and not any(ch.isdigit() for ch in x))]
    latest = {}
    for c, d, ids, at in rows:
        if (c, d) not in latest or at > latest[(c, d)][0]:
            latest[(c, d)] = (at, ids)
    want = []
    for c, d, _, _ in rows:
        words = sorted({w for i in latest[(c, d)][1] for w in kw.get(i, [])}, key=lambda s: s.encode())
        pairs = []
        for w in words:
            v = int(hashlib.md5(f"42:{c}:{w}".encode()).hexdigest()[:8], 16) % 10000 if c <= 11 else 0
            pairs.append((w, v))
        pairs.sort(key=lambda p: (-p[1], p[0].encode()))
        want.append((c, d, sum(v for _, v in pairs), tuple(pairs)))
    assert got == sorted(want)


def test_hot_venue_keyword_attendance_matches_python(spark):
    rnd = random.Random(5)
    _, cities, _, venues, events = _made_up_tables(rnd)
    city_df = spark.createDataFrame(cities, "id int, name string, state string, latitude double, longitude double, area double")
    v_df = spark.createDataFrame(venues, "place_id long, name string, category string, latitude double, longitude double")
    e_df = spark.createDataFrame(events, "place_id long, event_id long, name string, attending_count long, start_time string, fetched_at timestamp")
    cand = spark.createDataFrame([(c, k) for c in range(1, 12) for k in ["jazz", "park", "*", "CARS"]], "cityid int, keyword string")
    kept = pl.top_places(pl.search_places(cand, city_df, v_df), 50)
    got = {(r[0], r[1]): r[2] for r in ev.keyword_attendance(kept, ev.merge_event_snapshots(e_df)).collect()}

    per_place = {}
    for p, _, _, n, _, _ in events:
        per_place[p] = per_place.get(p, 0) + (n or 0)
    want = {}
    for c, _, _, lat, lon, area in cities:
        radius = math.floor(math.sqrt(area)) * 1000
        for k in ["jazz", "park", "*", "CARS"]:
            found = []
            for pid, name, _, plat, plon in venues:
                a = math.sin(math.radians(plat - lat) / 2) ** 2 + math.cos(math.radians(lat)) * math.cos(
                    math.radians(plat)) * math.sin(math.radians(plon - lon) / 2) ** 2
                dist = math.floor(2 * R * math.asin(math.sqrt(min(1.0, a))) + 0.5)
                if dist <= radius and (k == "*" or (name is not None and k.lower() in name.lower())):
                    found.append((dist, pid))
            found.sort()
            if found:
                want[(c, k)] = sum(per_place.get(pid, 0) for _, pid in found[:50])
    assert got == want
