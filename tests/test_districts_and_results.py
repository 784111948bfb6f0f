"""Seats, districts, boundaries, completeness and published results against plain Python."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from decennial import layouts as L
from decennial import queries as Q
from decennial.plans import boundaries, districts
from tests import plain
from tests.builders import T0, delimited_geo, segment_line, write_tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def panel(spark, root):
    return [r.asDict() for r in Q.state_summary_panel(spark, root).collect()]


def plain_seats(populations, seats):
    """One seat each, then seat by seat to the highest priority value."""
    held = dict.fromkeys(sorted(populations), 1)
    for _ in range(seats - len(held)):
        held[max(held, key=lambda s: (populations[s] / math.sqrt(held[s] * (held[s] + 1)), [-ord(c) for c in s]))] += 1
    return held


def test_seats(spark, root, panel):
    found = {(r.state, r.year): r for r in Q.seat_apportionment(spark, root).collect()}
    for year in L.CENSUS_YEARS:
        people = {r["state"]: r["total_population"] for r in panel if r["year"] == year and r["total_population"] is not None}
        expected = plain_seats(people, 435)
        assert {s: r.seats for (s, y), r in found.items() if y == year} == expected
        for state, seats in expected.items():
            row, before = found[state, year], found.get((state, year - 10))
            assert row.people_per_seat == people[state] / seats
            assert row.seats_change == (seats - before.seats if before else None)


def test_seats_of_equal_and_empty_states(spark):
    rows = [("BB", 2000, 100), ("AA", 2000, 100), ("CC", 2000, 0), ("AA", 2020, 0), ("BB", 2020, 0), ("DD", 2020, None)]
    frame = spark.createDataFrame(rows, "state string, year int, total_population long")
    found = {(r.state, r.year): (r.seats, r.seats_change) for r in districts.seat_apportionment(frame, 6).collect()}
    assert found == {("AA", 2000): (3, None), ("BB", 2000): (2, None), ("CC", 2000): (1, None),
                     ("AA", 2020): (5, None), ("BB", 2020): (1, None)}
    few = {r.state: r.seats for r in districts.seat_apportionment(frame.where("year = 2000"), 2).collect()}
    assert few == {"AA": 1, "BB": 1, "CC": 1}


def plain_plan(blocks, first, last, out):
    n = last - first + 1
    if n == 1:
        out.update({b["area_code"]: first for b in blocks})
        return
    def span(side):
        known = [b[side] for b in blocks if b[side] is not None]
        return max(known) - min(known) if known else 0
    side = "latitude" if span("latitude") >= span("longitude") else "longitude"
    ordered = sorted(blocks, key=lambda b: (b[side] is None, b[side] or 0, b["area_code"]))
    total, reached, best = sum(b["total_population"] or 0 for b in blocks), 0, None
    for i, people in enumerate([0, *[b["total_population"] or 0 for b in ordered]]):
        reached += people
        miss = abs(n * reached - n // 2 * total)
        if best is None or miss < best[0]:
            best = (miss, i)
    plain_plan(ordered[:best[1]], first, first + n // 2 - 1, out)
    plain_plan(ordered[best[1]:], first + n // 2, last, out)


def check_plan(blocks, seats, found):
    per_state, expected = defaultdict(list), {}
    for b in blocks:
        per_state[b["state"]].append(b)
    for state, rows in per_state.items():
        if state in seats:
            plain_plan(rows, 1, seats[state], expected)
        else:
            expected.update({b["area_code"]: None for b in rows})
    assert {r.area_code: r.district for r in found} == expected and len(found) == len(blocks)


def test_district_plan_on_delivered_blocks(spark, root):
    blocks = [r.asDict() for r in Q.area_population_panel(spark, root).where("year = 2020 and summary_level = 750").collect()]
    seats = {r.state: r.seats for r in Q.seat_apportionment(spark, root).where("year = 2020").collect()}
    found = Q.district_plan_2020(spark, root).collect()
    check_plan(blocks, seats, found)
    sizes = defaultdict(lambda: [0, 0])
    for r in found:
        if r.district is not None:
            sizes[r.state, r.district][0] += 1
            sizes[r.state, r.district][1] += r.total_population or 0
    profile = {(r.state, r.district): r for r in Q.district_profile_2020(spark, root).collect()}
    assert {k: [r.blocks, r.population] for k, r in profile.items()} == dict(sizes)
    adults = defaultdict(lambda: [None, None])
    extract = {(r.state, r.logrecno): r for r in Q.detailed_extract_all_levels_2020(spark, root).where("summary_level = 750").collect()}
    for r in found:
        e = extract[r.state, r.logrecno]
        for i, value in enumerate((e.adult_total_population, e.adult_nh_white)):
            if value is not None and r.district is not None:
                adults[r.state, r.district][i] = (adults[r.state, r.district][i] or 0) + value
    for key, r in profile.items():
        people, white = adults[key]
        assert (r.adult_population, r.adult_nh_white) == (people, white)
        assert r.minority_share == (1 - white / people if people and white is not None else None)
        assert r.ideal_population == sum(v[1] for k, v in sizes.items() if k[0] == r.state) / seats[r.state]


def test_district_plan_of_odd_blocks(spark):
    import random
    rng = random.Random(4)
    blocks = [{"state": s, "logrecno": f"{i}", "area_code": f"{s}{i:03}", "total_population": rng.choice((None, 0, 0, 3, 70)),
               "latitude": rng.choice((None, 1.0, 1.5, rng.random())), "longitude": rng.choice((None, 2.0, 3 * rng.random()))}
              for s in ("AA", "BB", "CC", "DD") for i in range(60)]
    blocks += [{"state": "EE", "logrecno": "1", "area_code": "EE1", "total_population": 5, "latitude": None, "longitude": None}]
    seats = {"AA": 7, "BB": 1, "DD": 12, "EE": 3, "FF": 2}
    frame = spark.createDataFrame([tuple(b.values()) for b in blocks], "state string, logrecno string, area_code string, "
                                  "total_population long, latitude double, longitude double")
    plan = districts.district_plan(frame, spark.createDataFrame(list(seats.items()), "state string, seats int"))
    check_plan(blocks, seats, plan.collect())


def haversine(a, b):
    (lat, lon), (lat2, lon2) = ((math.radians(v) for v in p) for p in (a, b))
    return math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2


def test_dense_blocks_are_compared_with_few_others(spark):
    # 2,500 blocks about 110 m apart: each has a dozen others at most in reach of the first cells.
    blocks = spark.range(2500).select(
        F.lit("AA").alias("state"), (F.col("id") % 50 / 1000 + 40).alias("latitude"),
        (F.floor(F.col("id") / 50) / 750 - 75).alias("longitude"),
        F.col("id").cast("string").alias("area_code"), F.lit("1").alias("tract_code"))
    assert 2500 <= boundaries.within_reach(blocks, blocks, boundaries.FIRST_CELL).count() <= 12 * 2500
    assert all(r.area_code == str(round((r.latitude - 40) * 1000) + 50 * round((r.longitude + 75) * 750))
               for r in boundaries.nearest(blocks, blocks).collect())


def test_seats_of_a_plan_need_no_other_census(spark, tmp_folder):
    geo = [("g.pl", 1, 2020, T0, delimited_geo("AA", "040", "0000001"))]
    counts = [("c.pl", 1, 2020, 1, T0, segment_line(2020, 1, "AA", "0000001", total=5))]
    write_tables(spark, tmp_folder, geo=geo, counts=counts)
    spark.createDataFrame([(1,)], "unrelated int").write.mode("overwrite").parquet(f"{tmp_folder}/archives.parquet")
    assert [(r.state, r.seats) for r in Q._seats_2020(spark, tmp_folder).collect()] == [("AA", 435)]


def test_nearest_blocks_cross_the_180th_meridian_and_the_pole(spark):
    import random
    rng = random.Random(8)
    place = lambda: rng.choice([(rng.uniform(50, 52), rng.choice((-1, 1)) * rng.uniform(178, 180)), (rng.uniform(88, 90), rng.uniform(-180, 180)),
                                (rng.uniform(-80, 80), rng.uniform(-180, 180)), (40 + rng.random() / 50, -70 + rng.random() / 50)])
    targets = [(rng.choice("AB"), *place(), f"a{i:03}") for i in range(150)]
    targets += [(s, lat, lon, f"z{c}") for s, lat, lon, c in targets[:20]]
    points = [(s, *place()) for s in "ABC" for _ in range(80)] + [t[:3] for t in targets[:9]]
    found = boundaries.nearest(
        spark.createDataFrame(points, "state string, latitude double, longitude double"),
        spark.createDataFrame(targets, "state string, latitude double, longitude double, area_code string").withColumn(
            "tract_code", F.lit("t")))
    expected = {p: min((haversine(p[1:], t[1:3]), t[3]) for t in targets if t[0] == p[0])[1] for p in points if p[0] != "C"}
    assert {(r.state, r.latitude, r.longitude): r.area_code for r in found.collect()} == expected


def test_tract_history(spark, root):
    tracts = {}
    for g in plain.geography(root, (2020,)):
        if g["summary_level"] == 750:
            tracts[g["state"], g["logrecno"]] = "".join(g[k] or "" for k in ("state_code", "county", "tract"))
    blocks = Q.area_population_panel(spark, root).where("summary_level = 750").collect()
    sums = {t: [0, 0, 0] for t in tracts.values()}
    near = defaultdict(list)
    for b in blocks:
        if b.year == 2020:
            tract = tracts[b.state, b.logrecno]
            sums[tract][2] += b.total_population or 0
            if b.latitude is not None and b.longitude is not None:
                near[b.state].append(((b.latitude, b.longitude), b.area_code, tract))
    for b in blocks:
        if b.year != 2020 and None not in (b.total_population, b.latitude, b.longitude) and near[b.state]:
            nearest = min((haversine((b.latitude, b.longitude), at), code, tract) for at, code, tract in near[b.state])
            sums[nearest[2]][(b.year - 2000) // 10] += b.total_population
    found = {r.tract_code: [r.population_2000, r.population_2010, r.population_2020]
             for r in Q.tract_history_on_2020_boundaries(spark, root).collect()}
    assert found == sums


def test_segregation(spark, root):
    cells = {"white": "P0020005", "african_american": "P0020006", "asian": "P0020008", "hispanic": "P0020002"}
    counties = defaultdict(list)
    for year in L.CENSUS_YEARS:
        counts = plain.counts(root, year, 1, cells)
        for g in plain.geography(root, (year,)):
            if g["summary_level"] == 150:
                counties[year, g["state_code"] + g["county"]] += counts.get((g["state"], g["logrecno"]), [])
    expected = {}
    for key, units in counties.items():
        total = {c: sum(u[c] for u in units) for c in cells}
        if units:
            expected[key] = (len(units), *[
                sum(abs(u[c] / total[c] - u["white"] / total["white"]) for u in units) / 2 if total[c] and total["white"] else None
                for c in ("african_american", "asian", "hispanic")])
    found = {(r.year, r.county_code): tuple(r)[3:] for r in Q.segregation_by_county(spark, root).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
