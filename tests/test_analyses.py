"""Analyses on a small hand-built panel of eight jurisdictions.

The populations, expected projections and growth rates are the published
figures of eight states for 2000, 2010 and 2020.
"""

import pytest
from pyspark.sql import functions as F

from decennial.plans import analyses

# state, region (current), region as carried by an older 2010 file, p2000, p2010, p2020,
# expected 2030 projection, expected growth rate
PANEL = [
    ("CA", 4, 0, 33871648, 37253956, 39538223, 42340111, 0.136854510686),
    ("TX", 3, 4, 20851820, 25145561, 29145505, 34119677, 0.315049050482),
    ("NY", 1, 3, 18976457, 19378102, 20201249, 20951169, 0.072873432829),
    ("FL", 3, 1, 15982378, 18801310, 21538187, 24838259, 0.285071330397),
    ("IL", 2, 1, 12419293, 12830632, 12812508, 12904084, 0.014171809686),
    ("PA", 1, 4, 12281054, 12702379, 13002700, 13344696, 0.051917368722),
    ("MI", 2, 2, 9938444, 9883640, 10077331, 10211159, 0.026346569203),
    ("PR", 9, 7, 3808610, 3725789, 3285874, 2974980, -0.199461776489),
]
SCHEMA = "state string, summary_level int, region int, total_population long, year int"


def panel(spark, legacy_2010_region=False):
    rows = []
    for state, region, legacy, p0, p1, p2, _, _ in PANEL:
        rows.append((state, 40, region, p0, 2000))
        rows.append((state, 40, legacy if legacy_2010_region else region, p1, 2010))
        rows.append((state, 40, region, p2, 2020))
    return spark.createDataFrame(rows, SCHEMA)


def test_projection_matches_published_values(spark):
    out = {(r.state, r.year): r for r in analyses.state_projection_2030(panel(spark)).collect()}
    assert len(out) == 32
    for state, _, _, p0, p1, p2, p3, rate in PANEL:
        assert [out[(state, y)].population for y in (2000, 2010, 2020, 2030)] == [p0, p1, p2, p3]
        for y in (2000, 2010, 2020, 2030):
            assert out[(state, y)].growth_rate == pytest.approx(rate, abs=1e-12)


def test_top_state_history_order(spark):
    rows = analyses.top_state_history(panel(spark)).collect()
    assert len(rows) == 18
    by_year = {y: [r.state for r in rows if r.year == y] for y in (2000, 2010, 2020)}
    assert by_year[2000] == ["PA", "IL", "FL", "NY", "TX", "CA"]
    assert by_year[2010] == ["PA", "IL", "FL", "NY", "TX", "CA"]
    assert by_year[2020] == ["IL", "PA", "NY", "FL", "TX", "CA"]


def test_fastest_growing_regions_uses_largest_state(spark):
    rows = analyses.fastest_growing_regions(panel(spark, legacy_2010_region=True)).collect()
    got = [(r.region, r.population_2000, r.population_2010, r.population_2020,
            r.pct_growth_2000_to_2010, r.pct_growth_2010_to_2020, r.pct_growth_2000_to_2020)
           for r in rows]
    assert got[:4] == [
        (3, 20851820, 19378102, 29145505, -7.1, 50.4, 39.8),
        (4, 33871648, 25145561, 39538223, -25.8, 57.2, 16.7),
        (1, 18976457, 18801310, 20201249, -0.9, 7.4, 6.5),
        (2, 12419293, 9883640, 12812508, -20.4, 29.6, 3.2),
    ]


def test_projection_edge_cases(spark):
    rows = [("A", 40, 1, 0, 2000), ("A", 40, 1, 10, 2010), ("A", 40, 1, 20, 2020),
            ("B", 40, 1, 5, 2000), ("B", 40, 1, 6, 2020),
            ("C", 40, 1, 4, 2000), ("C", 40, 1, 0, 2010), ("C", 40, 1, 0, 2020)]
    out = analyses.state_projection_2030(spark.createDataFrame(rows, SCHEMA))
    got = {(r.state, r.year): (r.population, r.growth_rate) for r in out.collect()}
    assert ("B", 2030) not in got
    assert got[("A", 2030)] == (None, None)
    assert got[("C", 2030)][0] is None and got[("C", 2000)][1] is None


def test_rank_changes_need_previous_census(spark):
    rows = [("A", 40, 1, 10, 2000), ("B", 40, 1, 20, 2000), ("A", 40, 1, 30, 2010),
            ("B", 40, 1, 20, 2010), ("B", 40, 1, 5, 2020), ("C", 40, 1, 7, 2020),
            ("A", 40, 1, None, 2020)]
    out = analyses.state_rank_changes(spark.createDataFrame(rows, SCHEMA))
    got = {(r.state, r.year): (r.rank, r.rank_change) for r in out.collect()}
    assert got[("A", 2000)] == (2, None)
    assert got[("A", 2010)] == (1, 1)
    assert got[("B", 2010)] == (2, -1)
    assert got[("C", 2020)] == (1, None)
    assert got[("B", 2020)] == (2, 0)
    assert ("A", 2020) not in got


def test_region_totals_and_shares(spark):
    df = panel(spark)
    totals = {(r.region, r.year): r.total_population
              for r in analyses.region_totals_by_year(df).collect()}
    assert totals[(3, 2020)] == 29145505 + 21538187
    shares = analyses.region_share_by_year(df).where(F.col("year") == 2010).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)


def test_fastest_growing_regions_by_total_and_null_region(spark):
    rows = [(s, 40, r, p, y) for s, r, p, y in [
        ("A", 1, 10, 2000), ("A", 1, 20, 2010), ("A", 1, 40, 2020),
        ("B", 1, 10, 2000), ("B", 1, 10, 2010), ("B", 1, 10, 2020),
        ("C", None, 5, 2000), ("C", None, 5, 2010), ("C", None, 5, 2020),
        ("D", 2, 0, 2000), ("D", 2, 3, 2010), ("D", 2, 3, 2020),
        ("E", 3, 1, 2000), ("E", 3, 1, 2010)]]
    out = analyses.fastest_growing_regions(spark.createDataFrame(rows, SCHEMA), agg="sum")
    got = [(r.region, r.population_2020, r.pct_growth_2000_to_2020) for r in out.collect()]
    assert got == [(1, 50, 150.0), (2, 3, None)]
