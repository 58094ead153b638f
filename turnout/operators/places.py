"""Venue directory and the place search: venues matching a keyword within a city's radius.

The search is a theta join (distance and substring predicates). It is planned as
two equi-joins so that no city is ever paired with every venue or every venue
with every keyword:

1. Spatial: every venue gets one grid cell per level of a small multi-level grid;
   every city picks the finest level at which its spherical bounding box covers a
   bounded number of cells and is exploded into those cells. Spark chooses the
   join by size. The exact haversine distance then filters the candidates.
2. Text: which keywords a name contains does not depend on the city, so distinct keywords
   meet distinct names once, before any city does. A keyword can only occur in a name that
   contains each of its trigrams, and is joined on its rarest one to the trigram index of
   the names. A signature of all trigrams of a name, one long, then rules out most names
   that lack one of the others, and the exact substring test decides on the rest. ``'*'``
   matches every venue in range, which takes no names.

Spark takes an exploded table for as small as it was before. Joins of grid cells and
trigrams are therefore marked as merge joins, or their rows would be collected to be broadcast.

Where only the nearest matches are wanted, ``'*'`` is searched outwards: counts per grid
cell tell how far a city has to look for enough venues, and only cells up to there are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions import EARTH_RADIUS_M, haversine_m, search_radius_m, trigram_signature, trigrams

# Cell sizes in degrees of the spatial grid, finest first. Each divides both 180 and 360.
GRID_LEVELS = (0.05, 0.2, 1.0, 5.0)
# A city uses the finest level whose bounding box needs at most this many cells.
MAX_CELLS_PER_CITY = 36
# The grid of the outward search is finer, as a city only reads its innermost cells.
OUTWARD_LEVELS, OUTWARD_CELLS = (0.01, *GRID_LEVELS), 144


def current_places(places: DataFrame) -> DataFrame:
    """One row per venue id from its latest fetch.

    Ties on ``fetched_at`` go to the smaller latitude, then the smaller longitude,
    nulls last.
    """
    order = F.struct(
        F.col("fetched_at"),
        F.col("latitude").isNotNull(),
        -F.col("latitude"),
        F.col("longitude").isNotNull(),
        -F.col("longitude"),
        F.col("name"),
        F.col("category"),
    )
    row = F.struct("name", "category", "latitude", "longitude", "fetched_at")
    return (
        places.groupBy("place_id")
        .agg(F.max_by(row, order).alias("p"))
        .select("place_id", "p.name", "p.category", "p.latitude", "p.longitude", "p.fetched_at")
    )


def place_conflicts(places: DataFrame) -> DataFrame:
    """Venues landed more than once with differing names or coordinates (nulls equal to nulls)."""
    return (
        places.groupBy("place_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct("latitude", "longitude")).alias("positions"),
            F.count_distinct(F.struct("name")).alias("names"),
            F.count_distinct(F.struct("name", "latitude", "longitude")).alias("_variants"),
        )
        .where(F.col("_variants") > 1)
        .drop("_variants")
    )


def searchable_cities(current_cities: DataFrame) -> DataFrame:
    """Cities with coordinates and a radius: (cityid, latitude, longitude, radius_m)."""
    return current_cities.select(
        F.col("id").alias("cityid"),
        "latitude",
        "longitude",
        search_radius_m(F.col("area")).alias("radius_m"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("radius_m").isNotNull())


def cities_of(current_cities: DataFrame, rows: DataFrame) -> DataFrame:
    """The cities whose id occurs in the ``cityid`` column of ``rows``."""
    return current_cities.join(rows.select(F.col("cityid").alias("id")).distinct(), "id", "left_semi")


def _cell(value: Column, offset: float, size: float, count: int) -> Column:
    return F.least(F.greatest(F.floor((value + offset) / size), F.lit(0)), F.lit(count - 1)).cast("int")


def _cell_id(level: int | Column, cy: Column, cx: Column) -> Column:
    """One number per cell of all levels. Spark sorts by a single number far faster than by level, row and column."""
    return (F.lit(level) * 1_000_000 + cy) * F.lit(1_000_000).cast("bigint") + cx


def _city_cells(cities: DataFrame, levels: tuple[float, ...] = GRID_LEVELS, max_cells: int = MAX_CELLS_PER_CITY) -> DataFrame:
    """Explode each city into the grid cells its spherical bounding box covers."""
    delta = (F.col("radius_m") + 1.0) / EARTH_RADIUS_M  # angular radius with a rounding margin
    lat_lo = F.col("latitude") - F.degrees(delta)
    lat_hi = F.col("latitude") + F.degrees(delta)
    ratio = F.sin(delta) / F.cos(F.radians(F.col("latitude")))
    all_lon = (lat_hi >= 90) | (lat_lo <= -90) | (ratio >= 1) | (delta >= math.pi / 2)
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0))))
    lon_lo = F.col("longitude") - dlon
    lon_hi = F.col("longitude") + dlon

    c = cities.select(
        "cityid", "latitude", "longitude", "radius_m",
        lat_lo.alias("lat_lo"), lat_hi.alias("lat_hi"),
        lon_lo.alias("lon_lo"), lon_hi.alias("lon_hi"), all_lon.alias("all_lon"),
    )
    spans = []
    for level, size in enumerate(levels):
        rows, cols = round(180 / size), round(360 / size)
        y0 = _cell(F.col("lat_lo"), 90.0, size, rows)
        y1 = _cell(F.col("lat_hi"), 90.0, size, rows)
        x0 = F.floor((F.col("lon_lo") + 180.0) / size).cast("int")
        x1 = F.floor((F.col("lon_hi") + 180.0) / size).cast("int")
        nx = F.when(F.col("all_lon"), F.lit(cols)).otherwise(x1 - x0 + 1)
        spans.append((level, cols, y0, y1, x0, x1, (y1 - y0 + 1) * nx))

    # Finest level within the cell cap, else the coarsest.
    chosen = F.lit(len(levels) - 1)
    for level, _, _, _, _, _, n in reversed(spans[:-1]):
        chosen = F.when(n <= max_cells, F.lit(level)).otherwise(chosen)
    c = c.withColumn("level", chosen)

    def pick(i: int) -> Column:
        out = None
        for s in spans:
            out = F.when(F.col("level") == s[0], s[i]) if out is None else out.when(F.col("level") == s[0], s[i])
        return out

    c = c.select(
        "cityid", "latitude", "longitude", "radius_m", "all_lon", "level",
        pick(1).alias("cols"), pick(2).alias("y0"), pick(3).alias("y1"), pick(4).alias("x0"), pick(5).alias("x1"),
    )
    xs = F.when(F.col("all_lon"), F.sequence(F.lit(0), F.col("cols") - 1)).otherwise(
        F.transform(F.sequence("x0", "x1"), lambda x: F.pmod(x, F.col("cols")))
    )
    return (
        c.withColumn("cy", F.explode(F.sequence("y0", "y1")))
        .withColumn("cx", F.explode(xs))
        .select(
            _cell_id(F.col("level"), F.col("cy"), F.col("cx")).alias("cell"), "level", "cy", "cx", "cityid",
            F.col("latitude").alias("city_lat"), F.col("longitude").alias("city_lon"), "radius_m",
        )
    )


def _place_cells(places: DataFrame, levels: tuple[float, ...] = GRID_LEVELS) -> DataFrame:
    cells = []
    for level, size in enumerate(levels):
        rows, cols = round(180 / size), round(360 / size)
        cy = _cell(F.col("latitude"), 90.0, size, rows)
        cx = F.pmod(F.floor((F.col("longitude") + 180.0) / size), F.lit(cols))
        cells.append(_cell_id(level, cy, cx))
    return places.select("place_id", "latitude", "longitude", F.explode(F.array(*cells)).alias("cell"))


def levels_in_use(current_cities: DataFrame) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """The cell sizes that the cities need of :data:`GRID_LEVELS` and of :data:`OUTWARD_LEVELS`.

    A search copies every venue once per size. Whoever searches the same cities again and
    again can find the sizes once, so that no copies are made for the others.
    """
    cities = searchable_cities(current_cities)

    def used(levels: tuple[float, ...], max_cells: int) -> tuple[float, ...]:
        rows = _city_cells(cities, levels, max_cells).select("level").distinct().collect()  # one short row per size
        return tuple(levels[i] for i in sorted(row["level"] for row in rows)) or levels

    return used(GRID_LEVELS, MAX_CELLS_PER_CITY), used(OUTWARD_LEVELS, OUTWARD_CELLS)


def venues_in_range(cities: DataFrame, venues: DataFrame, levels: tuple[float, ...] = GRID_LEVELS) -> DataFrame:
    """(cityid, place_id, distance_m) for every venue with coordinates within each city's radius.

    ``cities`` is :func:`searchable_cities`; ``venues`` has place_id, latitude, longitude.
    The cell sizes ``levels`` change the cost, not the result.
    """
    city_cells = _city_cells(cities, levels)
    place_cells = _place_cells(
        venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()), levels
    )
    pairs = place_cells.join(city_cells.hint("merge"), "cell")
    dist = F.round(haversine_m("city_lat", "city_lon", "latitude", "longitude"), 0).cast("bigint")
    return (
        pairs.select("cityid", "place_id", "radius_m", dist.alias("distance_m"))
        .where(F.col("distance_m") <= F.col("radius_m"))
        .drop("radius_m")
    )


def nearest_in_range(
    cities: DataFrame, venues: DataFrame, limit: int, levels: tuple[float, ...] = OUTWARD_LEVELS
) -> DataFrame:
    """The ``limit`` nearest venues in range of each city (cityid, place_id, distance_m, rank), ties by place_id.

    A cell lies between two distances from the city: that of its centre less or plus
    half its diagonal. Once the cells that end within some distance hold ``limit``
    venues, no venue beyond it can be among the nearest.
    """
    located = venues.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    place_cells = _place_cells(located, levels)
    counts = place_cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    size = F.get(F.array(*[F.lit(x) for x in levels]), F.col("level"))
    centre = haversine_m("city_lat", "city_lon", (F.col("cy") + 0.5) * size - 90, (F.col("cx") + 0.5) * size - 180)
    reach = F.radians(size) * (EARTH_RADIUS_M * math.sqrt(0.5)) + 1  # half the diagonal, and rounding
    around = _city_cells(cities, levels, OUTWARD_CELLS).hint("merge").join(counts, "cell").withColumns(
        {"begins": centre - reach, "ends": centre + reach}
    )
    inner = Window.partitionBy("cityid").orderBy("ends")
    held = F.sum(F.when(F.col("ends") <= F.col("radius_m"), F.col("n")).otherwise(0)).over(inner)
    enough = F.min(F.when(F.col("held") >= limit, F.col("ends"))).over(Window.partitionBy("cityid"))
    needed = around.withColumn("held", held).withColumn("far", F.least(enough, F.col("radius_m"))).where("begins <= far")
    dist = F.round(haversine_m("city_lat", "city_lon", "latitude", "longitude"), 0).cast("bigint").alias("distance_m")
    near = place_cells.join(needed.drop("n").hint("merge"), "cell").select("cityid", "place_id", "radius_m", dist).where("distance_m <= radius_m")
    order = Window.partitionBy("cityid").orderBy("distance_m", "place_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).drop("radius_m")


# The keyword that matches every venue.
MATCH_ALL = "*"


def search_places(
    candidates: DataFrame,
    current_cities: DataFrame,
    venues: DataFrame,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Every venue matching a city's keyword by name and lying within the city's search radius.

    ``candidates`` is (cityid, keyword); ``venues`` is the current venue directory.
    Every city of ``current_cities`` is indexed: pass only those of the candidates (:func:`cities_of`).
    A venue matches ``k`` when ``k = '*'`` or its lower-cased name contains the
    lower-cased ``k``. Returns (cityid, keyword, place_id, distance_m).

    ``vocabulary`` (a ``keyword`` column) may name a superset of the candidate
    keywords that is cheaper to compute, such as the dictionary's keywords; the
    trigram choice is then made from it instead of a second pass over the
    candidates.
    """
    in_range = venues_in_range(searchable_cities(current_cities), venues)
    everything = candidates.where(F.col("keyword") == MATCH_ALL).join(in_range, "cityid")
    by_name = _named_matches(candidates, in_range, venues, vocabulary)
    return by_name.unionByName(everything.select("cityid", "keyword", "place_id", "distance_m"))


def nearest_places(
    candidates: DataFrame,
    current_cities: DataFrame,
    venues: DataFrame,
    limit: int = 50,
    vocabulary: DataFrame | None = None,
    levels: tuple[tuple[float, ...], tuple[float, ...]] = (GRID_LEVELS, OUTWARD_LEVELS),
) -> DataFrame:
    """The ``limit`` nearest matches of :func:`search_places` per (cityid, keyword), with their rank.

    The match-all keyword, which every venue of a city matches, is searched outwards instead.
    ``levels`` may leave out cell sizes that none of the cities needs (:func:`levels_in_use`).
    """
    cities = searchable_cities(current_cities)
    in_range = venues_in_range(cities, venues, levels[0])
    by_name = top_places(_named_matches(candidates, in_range, venues, vocabulary), limit)
    everything = candidates.where(F.col("keyword") == MATCH_ALL)
    near = nearest_in_range(cities.join(everything.select("cityid"), "cityid", "left_semi"), venues, limit, levels[1])
    return by_name.unionByName(everything.join(near, "cityid").select(*by_name.columns))


def _named_matches(candidates: DataFrame, in_range: DataFrame, venues: DataFrame, vocabulary: DataFrame | None) -> DataFrame:
    """(cityid, keyword, place_id, distance_m) of venues in range whose name contains the keyword."""
    hits, contained = _name_candidates(candidates, in_range, venues, vocabulary)
    return hits.where(contained).select("cityid", "keyword", "place_id", "distance_m")


def _name_candidates(
    candidates: DataFrame, in_range: DataFrame, venues: DataFrame, vocabulary: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Venues that may match each city keyword by their trigrams, and the exact test, which Spark applies before the cities join.

    Each distinct name is indexed by its trigrams, and each distinct keyword joins the index
    on its rarest one. Keywords of fewer than three code points have no trigram. The keyword
    rule never produces them, but a direct caller may: they join on the empty one, which
    every name has, and are checked exactly.

    Spark tests early for empty lists to explode and for null signatures to compare, which
    would take the trigrams of every venue and city keyword before the distinct ones are found.
    The outer explode and the signature that is never null leave it nothing to test.
    """
    words = candidates.where(F.col("keyword") != MATCH_ALL)
    named = venues.select("place_id", F.lower("name").alias("lname"))
    grams = F.explode_outer(F.array_union(F.array(F.lit("")), trigrams(F.col("lname"))))
    index = named.select("lname").distinct().select("lname", _signature("lname").alias("signature"), grams.alias("gram"))
    gram_freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    vocab_source = words if vocabulary is None else vocabulary
    vocab = vocab_source.select("keyword").distinct().withColumn("lkw", F.lower("keyword"))
    grams = F.when(F.length("lkw") < 3, F.array(F.lit(""))).otherwise(trigrams(F.col("lkw")))
    chosen = (
        vocab.select("keyword", "lkw", F.explode_outer(grams).alias("gram"))
        .join(gram_freq, "gram", "left")
        .groupBy("keyword", "lkw")
        .agg(F.min_by("gram", F.struct(F.coalesce("freq", F.lit(0)), F.col("gram"))).alias("gram"))
    )
    found = chosen.withColumn("wanted", _signature("lkw")).join(index.hint("merge"), "gram")
    found = found.where(F.col("signature").bitwiseAND(F.col("wanted")) == F.col("wanted")).select("keyword", "lkw", "lname")
    hits = in_range.join(named.join(found, "lname"), "place_id").join(words, ["cityid", "keyword"])
    return hits, F.col("lname").contains(F.col("lkw"))


def _signature(column: str) -> Column:
    return F.coalesce(trigram_signature(F.col(column)), F.lit(0).cast("bigint"))


def top_places(matches: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` nearest matches per (cityid, keyword), ties by place_id, with their rank.

    ``row_number() <= limit`` is planned as a window group limit, so each map
    partition keeps only its own top ``limit`` rows per group before the shuffle.
    """
    w = Window.partitionBy("cityid", "keyword").orderBy("distance_m", "place_id")
    return (
        matches.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
    )


def keyword_place_counts(candidates: DataFrame, matches: DataFrame, limit: int = 50) -> DataFrame:
    """Per known city keyword: venues matched in range and how many the cap keeps."""
    counts = matches.groupBy("cityid", "keyword").agg(F.count(F.lit(1)).alias("matched"))
    return (
        candidates.join(counts, ["cityid", "keyword"], "left")
        .select(
            "cityid",
            "keyword",
            F.coalesce("matched", F.lit(0)).alias("matched"),
            F.least(F.coalesce("matched", F.lit(0)), F.lit(limit)).cast("bigint").alias("kept"),
        )
    )
