"""Jobs on the smallest delivered tables against plain-Python computations."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from decennial import layouts as L
from decennial import queries as Q


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _geo_lines(root, year):
    table = pq.read_table(os.path.join(root, "geo_lines.parquet")).to_pylist()
    for r in table:
        if r["census_year"] != year:
            continue
        text = r["line"].decode("iso-8859-1")
        if text.endswith("\r"):
            text = text[:-1]
        yield r, text


def _kept_geo(root, year):
    kept = set()
    for _, text in _geo_lines(root, year):
        if year == 2020:
            f = text.split("|")
            if len(f) == 97:
                kept.add((f[1].strip(), f[7].strip(), f[2].strip(), f[10].strip(), text))
        elif len(text) == 500:
            kept.add((text[6:8].strip(), text[18:25].strip(), text[8:11].strip(),
                      text[25:26].strip(), text))
    return kept


def _kept_counts(root, year, segment):
    sep = L.segment_separator(year)
    n = L.segment_field_count(segment)
    out = set()
    for r in pq.read_table(os.path.join(root, "count_lines.parquet")).to_pylist():
        if r["census_year"] != year or r["segment"] != segment:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        f = text.split(sep)
        if len(f) == n and all(v.isdigit() and v.isascii() for v in f[5:]):
            out.add(text)
    return out


@pytest.mark.parametrize("year", [2010, 2020])
def test_state_summary_matches_plain_python(spark, root, year):
    geo = [g for g in _kept_geo(root, year) if g[2] == "040"]
    counts = defaultdict(list)
    for text in _kept_counts(root, year, 1):
        f = text.split(L.segment_separator(year))
        counts[(f[1].strip(), f[4].strip())].append(f)
    names = L.segment_field_names(1)
    expected = set()
    for state, logrecno, _, region, _ in geo:
        matches = counts.get((state, logrecno)) or [None]
        for f in matches:
            values = tuple(None if f is None else int(f[names.index(c)])
                           for c in L.SUMMARY_COUNTS.values())
            expected.add((state, 40, int(region) if region else None, *values, year))
    got = {tuple(r) for r in getattr(Q, f"state_summary_{year}")(spark, root).collect()}
    assert got == expected


def test_areas_per_level_matches_plain_python(spark, root):
    expected = defaultdict(set)
    for year in (2010, 2020):
        for state, logrecno, sumlev, _, _ in _kept_geo(root, year):
            expected[(year, state, int(sumlev))].add(logrecno)
    got = {(r.year, r.state, r.summary_level): r.areas
           for r in Q.areas_per_state_level(spark, root).collect() if r.year != 2000}
    assert got == {k: len(v) for k, v in expected.items()}


def test_approx_distinct_within_bounds(spark, root):
    exact = {(r.year, r.state): r.areas for r in
             spark.createDataFrame(Q.areas_per_state_level(spark, root).collect())
             .groupBy("year", "state").sum("areas")
             .withColumnRenamed("sum(areas)", "areas").collect()}
    got = {(r.year, r.state): r.approx_areas for r in Q.approx_distinct_areas(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_block_quantiles_rank_error(spark, root):
    panel = Q.area_population_panel(spark, root).where("summary_level = 750").collect()
    groups = defaultdict(list)
    for r in panel:
        if r.total_population is not None:
            groups[(r.year, r.state)].append(r.total_population)
    for r in Q.block_population_quantiles(spark, root).collect():
        values = sorted(groups[(r.year, r.state)])
        assert r.blocks == len(values)
        tol = max(1, math.ceil(0.01 * len(values)))
        for q, v in ((0.5, r.median_population), (0.9, r.p90_population)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= tol for rank in ranks)
