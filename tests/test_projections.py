"""Consistent projections against plain Python, and on invented families of areas."""

import os
from collections import defaultdict

import pytest

from decennial import layouts as L
from decennial import queries as Q
from decennial.plans import areas, projections
from decennial.sources.tables import Deliveries

LEVELS = [L.STATE_LEVEL, L.COUNTY_LEVEL, L.TRACT_LEVEL]
PANEL = "year int, state string, summary_level int, area_code string, total_population long, state_code string, county string"


def plain_shares(whole, weights):
    """People of each area code, dealt one by one after rounding down."""
    if not any(weights.values()):
        weights = dict.fromkeys(weights, 1)
    total = sum(weights.values())
    shares = {code: whole * w // total for code, w in weights.items()}
    order = sorted(weights, key=lambda code: (-(whole * weights[code] % total), code))
    for code in order[:whole - sum(shares.values())]:
        shares[code] += 1
    return shares


def test_every_level_equals_plain_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    panel = areas.area_population_panel(Deliveries(spark, root), levels=LEVELS, extra=["state_code", "county"]).collect()
    rows = {r.area_code: r for r in panel if r.year == 2020}
    people = defaultdict(dict)
    for r in panel:
        people[r.area_code][r.year] = r.total_population
    found = {r.area_code: r for r in Q.consistent_projection_2030(spark, root).collect()}
    assert found.keys() == rows.keys()
    families = defaultdict(dict)
    for code, r in found.items():
        a, b, c = (people[code].get(y) for y in L.CENSUS_YEARS)
        assert (r.state, r.summary_level, r.population_2020) == (rows[code].state, rows[code].summary_level, c)
        if a and b and c is not None:
            assert abs(r.own_projection - (c ** 2 / b + c ** 1.5 / a ** 0.5) / 2) <= 1
        else:
            assert r.own_projection is None
        weight = next((n for n in (r.own_projection, c) if n is not None), 0)
        parent = {L.STATE_LEVEL: None, L.COUNTY_LEVEL: (L.STATE_LEVEL, rows[code].state_code),
                  L.TRACT_LEVEL: (L.COUNTY_LEVEL, rows[code].state_code, rows[code].county)}[r.summary_level]
        families[parent][code] = weight
    for code in families.pop(None):
        assert found[code].projection_2030 == found[code].own_projection
    parents = {(r.summary_level, r.state_code, r.county)[:2 if r.summary_level == L.STATE_LEVEL else 3]: code
               for code, r in rows.items() if r.summary_level != L.TRACT_LEVEL}
    shared = 0
    for parent, weights in families.items():
        whole = found[parents[parent]].projection_2030 if parent in parents else None
        expected = dict.fromkeys(weights) if whole is None else plain_shares(whole, weights)
        assert {code: found[code].projection_2030 for code in weights} == expected
        shared += whole is not None
    assert shared


@pytest.mark.parametrize("whole,weights", [
    (10, [1, 1, 1]), (2, [0, 0, 0]), (0, [5, 5]), (7, [0, 3, None]), (10 ** 12 + 1, [10 ** 12, 10 ** 12 - 1, 3]), (None, [1, 2])])
def test_shares_of_one_family(spark, whole, weights):
    children = spark.createDataFrame([(f"c{i}", "01", w, None) for i, w in enumerate(weights)],
                                     "area_code string, state_code string, own_projection long, population_2020 long")
    parents = spark.createDataFrame([("01", whole)], "state_code string, projection_2030 long")
    found = {r.area_code: r.projection_2030 for r in projections.share_out(children, parents, ["state_code"]).collect()}
    known = {f"c{i}": w or 0 for i, w in enumerate(weights)}
    assert found == (dict.fromkeys(known) if whole is None else plain_shares(whole, known))


def test_areas_without_parent_history_or_codes(spark):
    # Invented areas: a county without its state, a new tract, one that is gone, and one without codes.
    rows = [(2020, "aa", 40, "04001", 90, "01", None), (2010, "aa", 40, "04001", 90, "01", None),
            (2000, "aa", 40, "04001", 90, "01", None), (2020, "aa", 50, "05001001", 50, "01", "001"),
            (2020, "bb", 50, "05002001", 50, "02", "001"), (2020, "aa", 140, "14001001000100", 10, "01", "001"),
            (2020, "aa", 140, "14001001000200", None, "01", "001"), (2010, "aa", 140, "14001001000300", 40, "01", "001"),
            (2020, "aa", 140, "140000400", 5, None, None)]
    found = {r.area_code: (r.own_projection, r.projection_2030)
             for r in projections.consistent_projection(spark.createDataFrame(rows, PANEL)).collect()}
    assert found == {"04001": (90, 90), "05001001": (None, 90), "05002001": (None, None), "14001001000100": (None, 90),
                     "14001001000200": (None, 0), "140000400": (None, None)}
    assert projections.consistent_projection(spark.createDataFrame([], PANEL)).count() == 0
