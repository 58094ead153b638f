"""The grid-and-trigram venue search against a brute-force search over generated rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from turnout.functions import haversine_m
from turnout.operators import places
from turnout.operators.places import levels_in_use, nearest_in_range, nearest_places, search_places, searchable_cities, top_places, venues_in_range

CITY_SCHEMA = "id int, name string, state string, latitude double, longitude double, area double"
VENUE_SCHEMA = "place_id long, name string, category string, latitude double, longitude double"


def _cities():
    # Cities made up for the test, placed on the hard cases of the grid.
    return [
        (1, "Mid", "AA", 40.0, -74.0, 783.8),          # 27 km
        (2, "East edge", "BB", 10.0, 179.95, 900.0),   # circle crosses +180
        (3, "West edge", "CC", -5.0, -179.99, 400.0),  # circle crosses -180
        (4, "North", "DD", 89.9, 10.0, 2500.0),        # circle covers the pole
        (5, "Zero", "EE", 0.0, 0.0, 0.5),              # radius 0
        (6, "Huge", "FF", 30.0, 30.0, 250000.0),       # 500 km
        (7, "No area", "GG", 1.0, 1.0, None),
        (8, "No position", "HH", None, 1.0, 100.0),
    ]


def _venues(seed=7, n=3000):
    # Venues made up for the test: random positions around the cities above.
    rnd = random.Random(seed)
    words = ["Car Hall", "car park", "CARPET store", "Jazz Bar", "Café Noir", "Straße Eck", "the hall", None]
    rows = []
    centres = [(40.0, -74.0), (10.0, 179.95), (-5.0, -179.99), (89.9, 10.0), (0.0, 0.0), (30.0, 30.0)]
    for i in range(n):
        lat0, lon0 = centres[i % len(centres)]
        spread = 6.0 if lat0 == 30.0 else 0.5
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-spread, spread)))
        lon = lon0 + rnd.uniform(-spread, spread)
        lon = (lon + 180.0) % 360.0 - 180.0
        rows.append((1000 + i, rnd.choice(words), "x", lat, lon))
    rows.append((9000, "Exact Zero", "x", 0.0, 0.0))
    rows.append((9001, "No coords", "x", None, 0.0))
    return rows


def _brute_in_range(spark, cities, venues):
    c = searchable_cities(cities)
    pairs = c.crossJoin(venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    d = F.round(haversine_m(c["latitude"], c["longitude"], venues["latitude"], venues["longitude"]), 0).cast("bigint")
    return pairs.select("cityid", "place_id", d.alias("distance_m")).where(F.col("distance_m") <= F.col("radius_m"))


def test_grid_join_equals_brute_force(spark):
    cities = spark.createDataFrame(_cities(), CITY_SCHEMA)
    venues = spark.createDataFrame(_venues(), VENUE_SCHEMA)
    got = {tuple(r) for r in venues_in_range(searchable_cities(cities), venues).collect()}
    want = {tuple(r) for r in _brute_in_range(spark, cities, venues).collect()}
    assert got == want
    assert {c for c, _, _ in got} >= {1, 2, 3, 4, 6}
    assert (5, 9000, 0) in got


def test_keyword_match_is_case_insensitive_substring_and_star_takes_all(spark):
    cities = spark.createDataFrame(_cities(), CITY_SCHEMA)
    venues = spark.createDataFrame(_venues(), VENUE_SCHEMA)
    kws = ["car", "CAR", "*", "hall", "straße", "café", "zzz", "jazz bar", " car", "ca"]
    candidates = spark.createDataFrame([(c, k) for c in range(1, 9) for k in kws], "cityid int, keyword string")
    got = {tuple(r) for r in search_places(candidates, cities, venues).collect()}
    in_range = _brute_in_range(spark, cities, venues).join(venues.select("place_id", "name"), "place_id")
    want = set()
    for r in in_range.collect():
        for k in kws:
            name = r["name"]
            if k == "*" or (name is not None and k.lower() in name.lower()):
                want.add((r["cityid"], k, r["place_id"], r["distance_m"]))
    assert got == want
    assert any(k == "ca" for _, k, _, _ in got)


def test_signatures_rule_out_names_that_share_one_trigram(spark):
    """Names made up for the test all hold each trigram of "harbour", but few hold them all."""
    cities = spark.createDataFrame(_cities()[:1], CITY_SCHEMA)
    rnd = random.Random(5)
    parts = ["har", "arb", "rbo", "bou", "our"]
    names = [" ".join(rnd.sample(parts, 2)) for _ in range(2000)] + ["Harbour hall"] * 40
    venues = spark.createDataFrame([(i, n, "x", 40.0, -74.0) for i, n in enumerate(names)], VENUE_SCHEMA)
    candidates = spark.createDataFrame([(1, "harbour")], "cityid int, keyword string")
    hits, _ = places._name_candidates(candidates, venues_in_range(searchable_cities(cities), venues), venues, None)
    assert hits.count() == 40  # one trigram alone leaves several hundred
    assert search_places(candidates, cities, venues).count() == 40


def test_top_places_keeps_nearest_with_place_id_ties(spark):
    rows = [(1, "k", 100 + i, 10 * (i // 2)) for i in range(60)]
    matches = spark.createDataFrame(rows, "cityid int, keyword string, place_id long, distance_m long")
    kept = top_places(matches, 50).orderBy("rank").collect()
    assert len(kept) == 50
    assert [r["place_id"] for r in kept] == list(range(100, 150))
    assert kept[-1]["rank"] == 50


@pytest.mark.parametrize("limit", [1, 7, 50])
def test_outward_search_equals_the_nearest_of_all(spark, limit):
    cities = spark.createDataFrame(_cities(), CITY_SCHEMA)
    crowd = [(20_000 + i, "Same spot", "x", 40.01, -74.01) for i in range(120)]  # ties at one distance
    venues = spark.createDataFrame(_venues() + crowd, VENUE_SCHEMA)
    candidates = spark.createDataFrame([(c, k) for c in range(1, 9) for k in ("*", "car")], "cityid int, keyword string")
    got = {tuple(r) for r in nearest_places(candidates, cities, venues, limit).collect()}
    want = {tuple(r) for r in top_places(search_places(candidates, cities, venues), limit).collect()}
    assert got == want


@pytest.mark.parametrize("ids", [[1, 2, 3], [5, 6], [1, 4, 5, 6, 7, 8], [7, 8]])
def test_searches_need_only_the_cell_sizes_of_their_cities(spark, ids):
    """Cities of one size, of very different sizes, at the pole, and none that can be searched."""
    cities = spark.createDataFrame([c for c in _cities() if c[0] in ids], CITY_SCHEMA)
    venues = spark.createDataFrame([*_venues(), (None, "Carport", "x", 40.0, -74.0)], VENUE_SCHEMA)
    candidates = spark.createDataFrame([(c, k) for c in ids for k in ("*", "car")], "cityid int, keyword string")
    levels = levels_in_use(cities)
    assert ids == [7, 8] or len(levels[0]) < len(places.GRID_LEVELS) and len(levels[1]) < len(places.OUTWARD_LEVELS)
    got = spark_rows(nearest_places(candidates, cities, venues, levels=levels))
    assert got == spark_rows(nearest_places(candidates, cities, venues))


def test_outward_search_reads_few_venues_of_a_crowded_city(spark):
    """Venues made up for the test fill a large city; the nearest ones come from its innermost cells."""
    rnd = random.Random(3)
    rows = [(i, "v", "x", 40 + rnd.uniform(-0.2, 0.2), -74 + rnd.uniform(-0.2, 0.2)) for i in range(20_000)]
    near = nearest_in_range(searchable_cities(spark.createDataFrame(_cities()[:1], CITY_SCHEMA)), spark.createDataFrame(rows, VENUE_SCHEMA), 50)
    assert near.count() == 50
    joined = _join_rows(near._jdf.queryExecution().executedPlan())
    assert joined and max(joined) < 2_000


def test_grid_cells_of_cities_are_not_broadcast(spark):
    """A city covers many cells, which would all be collected to be broadcast."""
    cities = searchable_cities(spark.createDataFrame(_cities(), CITY_SCHEMA))
    venues = spark.createDataFrame(_venues(), VENUE_SCHEMA)
    for found in (nearest_in_range(cities, venues, 50), venues_in_range(cities, venues)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_grid_cells_are_sorted_by_one_number(spark):
    """Rows sorted by level, row and column are compared one by one, as most share the level."""
    cities = searchable_cities(spark.createDataFrame(_cities(), CITY_SCHEMA))
    plan = venues_in_range(cities, spark.createDataFrame(_venues(n=10), VENUE_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert len(sorts) == 2 and all(line.count(" ASC ") == 1 for line in sorts)


def _join_rows(plan) -> list[int]:
    """What the joins of a finished plan returned."""
    found, nodes = [], [plan]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        if "Join" in name:
            found.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_trigrams_are_taken_from_distinct_names_only(spark):
    cities = spark.createDataFrame(_cities(), CITY_SCHEMA).checkpoint()
    venues = spark.createDataFrame(_venues(n=10), VENUE_SCHEMA).checkpoint()
    wanted = spark.createDataFrame([(1, "car"), (1, "*")], "cityid int, keyword string").checkpoint()
    plan = search_places(wanted, cities, venues)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not [line for line in filters if "substring" in line or "xxhash64" in line]
