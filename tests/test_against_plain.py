"""Jobs on the smallest delivered tables against the plain-Python rules."""

import os
from collections import Counter, defaultdict

import pytest

from decennial import layouts as L
from decennial import queries as Q
from tests import plain


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _area_code(g):
    return "%03d" % g["summary_level"] + "".join(
        g[k] or "" for k in ("state_code", "county", "cousub", "tract", "block_group", "block"))


def test_geography_unified(spark, root):
    cols = ["year", "state", "logrecno", "summary_level", "region", "division", "state_code",
            "county", "cousub", "tract", "block_group", "block", "name", "pop100", "hu100",
            "land_area", "water_area", "latitude", "longitude"]
    expected = Counter(tuple(g[c] for c in cols) for g in plain.geography(root))
    got = Counter(tuple(r[c] for c in cols) for r in Q.geography_unified(spark, root).collect())
    assert got == expected


def test_area_population_panel(spark, root):
    expected = Counter()
    for year in L.CENSUS_YEARS:
        seg = plain.counts(root, year, 1, {"p": "P0010001"})
        for g in plain.geography(root, (year,)):
            for c in seg.get((g["state"], g["logrecno"]), [{"p": None}]):
                expected[(year, g["state"], _area_code(g), g["logrecno"], c["p"])] += 1
    got = Counter((r.year, r.state, r.area_code, r.logrecno, r.total_population)
                  for r in Q.area_population_panel(spark, root).collect())
    assert got == expected


def test_state_summary_2000(spark, root):
    seg = plain.counts(root, 2000, 1, L.SUMMARY_COUNTS)
    expected = set()
    for g in plain.geography(root, (2000,)):
        if g["summary_level"] != 40:
            continue
        for c in seg.get((g["state"], g["logrecno"]), [dict.fromkeys(L.SUMMARY_COUNTS)]):
            expected.add((g["state"], 40, g["region"], *c.values(), 2000))
    got = {tuple(r) for r in Q.state_summary_2000(spark, root).collect()}
    assert got == expected


def test_detailed_extract_2020(spark, root):
    cells = L.extract_count_cells()
    by_seg = defaultdict(dict)
    for name, cell in cells.items():
        by_seg[L.segment_of(cell)][name] = cell
    segs = {s: plain.counts(root, 2020, s, c) for s, c in by_seg.items()}
    expected = Counter()
    for g in plain.geography(root, (2020,)):
        if g["summary_level"] not in (40, 50, 60):
            continue
        row = {**g, "housing_units": g["hu100"]}
        values = {}
        for s, c in by_seg.items():
            found = segs[s].get((g["state"], g["logrecno"]))
            values.update(found[0] if found else dict.fromkeys(c))
        row.update(values)
        expected[tuple(row[c] for c in L.extract_columns())] += 1
    got = Counter(tuple(r) for r in Q.detailed_extract_2020(spark, root).collect())
    assert got == expected


def test_segment_counts_long_totals(spark, root):
    expected_rows = 0
    expected_sum = 0
    for year in (2010, 2020):
        for s in L.SEGMENTS_BY_YEAR[year]:
            for text in plain.count_texts(root, year, s):
                values = [int(v) for v in text.split(L.segment_separator(year))[5:]]
                expected_rows += len(values)
                expected_sum += sum(values)
    df = Q.segment_counts_long(spark, root)
    row = df.selectExpr("count(*) AS n", "sum(value) AS s", "count(field_name) AS named").first()
    assert (row.n, row.s, row.named) == (expected_rows, expected_sum, expected_rows)


def _area_rows(root, level):
    rows = []
    for year in L.CENSUS_YEARS:
        seg = plain.counts(root, year, 1, {"p": "P0010001"})
        for g in plain.geography(root, (year,)):
            if g["summary_level"] != level:
                continue
            for c in seg.get((g["state"], g["logrecno"]), [{"p": None}]):
                rows.append({**g, "area_code": _area_code(g), "total_population": c["p"]})
    return rows


def test_county_growth_contributions(spark, root):
    by_code = defaultdict(dict)
    for r in _area_rows(root, 50):
        if r["total_population"] is not None and r["year"] in (2000, 2020):
            by_code[r["area_code"]][r["year"]] = r
    counties = {code: v for code, v in by_code.items() if 2000 in v and 2020 in v}
    state_change = defaultdict(int)
    for v in counties.values():
        state_change[v[2020]["state"]] += v[2020]["total_population"] - v[2000]["total_population"]
    got = {r.area_code: r for r in Q.county_growth_contributions(spark, root).collect()}
    assert set(got) == set(counties)
    for code, v in counties.items():
        change = v[2020]["total_population"] - v[2000]["total_population"]
        total = state_change[v[2020]["state"]]
        assert got[code].change == change and got[code].state_change == total
        if total:
            assert got[code].share_of_state_change == pytest.approx(change / total)
        else:
            assert got[code].share_of_state_change is None


def test_tract_population_density(spark, root):
    expected = {}
    for r in _area_rows(root, 140):
        km2 = None if r["land_area"] is None else r["land_area"] / 1_000_000
        density = None if (km2 in (None, 0) or r["total_population"] is None) \
            else r["total_population"] / km2
        expected[(r["year"], r["area_code"])] = density
    got = {(r.year, r.area_code): r.density for r in Q.tract_population_density(spark, root).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value) if value is not None else got[key] is None


def test_segment_lines_tolerant_parse(spark, root):
    import re

    expected = {}
    for r in plain.table(root, "count_lines"):
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if not text:
            continue
        f = text.split(L.segment_separator(r["census_year"]))
        n = L.segment_field_count(r["segment"])
        if len(f) > n:
            continue
        cells = []
        for i in range(5, n):
            v = f[i] if i < len(f) else None
            ok = v is not None and re.fullmatch(r"[0-9]+", v) and int(v) < 2 ** 63
            cells.append(int(v) if ok else None)
        expected[r["record_id"]] = (r["census_year"], r["segment"], f[1] if len(f) > 1 else None,
                                    f[4] if len(f) > 4 else None, cells)
    got = {r.record_id: (r.census_year, r.segment, r.stusab, r.logrecno, list(r.counts))
           for r in Q.segment_lines_tolerant_parse(spark, root).collect()}
    assert got == expected


def _plain_dictionary(root):
    import re

    sections = (("PL1", "race"), ("PL2", "hisp"), ("PL3", "race18"), ("PL4", "hisp18"))
    out = Counter()
    for page in plain.table(root, "census_pages"):
        if not page["url"].endswith("/file_structure.htm"):
            continue
        year = int(re.search(r"/pl(\d{4})", page["url"]).group(1))
        rows = defaultdict(dict)
        for table_no, row_no, col_no, value in plain.table_cells(page["html"]):
            if table_no >= 2:
                value = value.replace("\r", "").replace("\n", "")
            rows[(table_no, row_no)][col_no] = value
        kept = defaultdict(list)
        for t, category in enumerate(("geo", "p1", "p2", "headers")):
            header = rows.get((t, 0), {})
            for (tn, rn), cells in sorted(rows.items()):
                if tn == t and rn > 0:
                    kept[category].append({header[c]: v for c, v in cells.items() if c in header})
        header = rows.get((4, 0), {})
        body = sorted((rn, cells) for (tn, rn), cells in rows.items() if tn == 4 and rn > 0)
        stub = {rn: {header[c]: v for c, v in cells.items() if c in header}.get("STUB", "")
                for rn, cells in body}
        starts = {}
        for prefix, category in sections:
            found = [rn for rn, s in stub.items() if s.startswith(prefix)]
            if found:
                starts[min(found)] = category
        current = None
        start = None
        for rn, cells in body:
            if rn in starts:
                current, start = starts[rn], rn
            if current is not None and rn >= start + 2:
                kept[current].append({header[c]: v for c, v in cells.items() if c in header})
        for category, entries in kept.items():
            for i, entry in enumerate(entries, 1):
                for name, value in entry.items():
                    out[(year, category, i, name, value)] += 1
    return out


def test_incremental_file_load(spark, root):
    first = {}
    for name in ("geo_lines", "count_lines"):
        for r in plain.table(root, name):
            t = first.get(r["source_path"])
            first[r["source_path"]] = r["loaded_at"] if t is None else min(t, r["loaded_at"])
    expected = Counter()
    for name in ("geo_lines", "count_lines"):
        for r in plain.table(root, name):
            if r["loaded_at"] == first[r["source_path"]]:
                line = r["line"].decode("iso-8859-1") if name == "geo_lines" else r["line"]
                expected[(r["source_path"], r["line_no"], line)] += 1
    got = Counter((r.source_path, r.line_no, r.line)
                  for r in Q.incremental_file_load(spark, root).collect())
    assert got == expected
    again = Counter((r.source_path, r.line_no, r.line)
                    for r in Q.incremental_file_load(spark, root).collect())
    assert again == expected


def test_full_width_geo_2010(spark, root):
    first = {}
    rows = [r for r in plain.table(root, "geo_lines") if r["census_year"] == 2010]
    for r in rows:
        t = first.get(r["source_path"])
        first[r["source_path"]] = r["loaded_at"] if t is None else min(t, r["loaded_at"])
    expected = Counter()
    for r in rows:
        if r["loaded_at"] != first[r["source_path"]]:
            continue
        text = r["line"].decode("iso-8859-1")
        text = text[:-1] if text.endswith("\r") else text
        if not text:
            continue
        text = text[:500]
        folder = r["source_path"].split("/")[-2][:2].lower()
        expected[(folder, r["source_path"], r["line_no"], text[6:8], text[18:25], text[226:316])] += 1
    got = Counter((r.jurisdiction, r.source_path, r.line_no, r.STUSAB, r.LOGRECNO, r.NAME)
                  for r in Q.full_width_geo_2010(spark, root).collect())
    assert got == expected


def test_tract_growth_top10(spark, root):
    by_code = defaultdict(dict)
    for r in _area_rows(root, 140):
        if r["total_population"] is not None and r["year"] in (2000, 2020):
            by_code[r["area_code"]][r["year"]] = r
    per_state = defaultdict(list)
    for code, v in by_code.items():
        if 2000 in v and 2020 in v and v[2000]["total_population"] > 0:
            p0, p2 = v[2000]["total_population"], v[2020]["total_population"]
            per_state[v[2020]["state"]].append(((p2 - p0) / p0 * 100, code, p0, p2))
    expected = {}
    for state, items in per_state.items():
        items.sort(key=lambda x: (-x[0], x[1]))
        for rank, (pct, code, p0, p2) in enumerate(items[:10], 1):
            expected[(state, rank)] = (code, p0, p2, pct)
    got = {(r.state, r.rank): (r.area_code, r.population_2000, r.population_2020, r.pct_growth)
           for r in Q.tract_growth_top10_per_state(spark, root).collect()}
    assert set(got) == set(expected)
    for key, (code, p0, p2, pct) in expected.items():
        assert got[key][:3] == (code, p0, p2)
        assert got[key][3] == pytest.approx(pct)


def _all_area_rows(root):
    return _area_rows(root, 40) + _area_rows(root, 50) + _area_rows(root, 750)


def test_block_rollups(spark, root):
    rows = _all_area_rows(root)
    blocks = [r for r in rows if r["summary_level"] == 750]
    county = defaultdict(lambda: [0, None, 0, None, None])
    for b in blocks:
        c = county[(b["year"], b["area_code"][3:8])]
        c[0] += 1
        if b["total_population"] is not None:
            c[1] = (c[1] or 0) + b["total_population"]
        if b["hu100"] is not None:
            c[3] = (c[3] or 0) + b["hu100"]
        c[4] = max(c[4] or "", b["state"])
    got = {(r.year, r.county_code): (r.blocks, r.population, r.housing_units, r.state)
           for r in Q.county_rollup_from_blocks(spark, root).collect()}
    assert got == {k: (v[0], v[1], v[3], v[4]) for k, v in county.items()}

    reported = defaultdict(lambda: None)
    for r in rows:
        if r["summary_level"] == 40 and r["total_population"] is not None:
            reported[(r["year"], r["state"])] = (reported[(r["year"], r["state"])] or 0) + r["total_population"]
    state_blocks = defaultdict(lambda: [0, None])
    for b in blocks:
        s = state_blocks[(b["year"], b["state"])]
        s[0] += 1
        if b["total_population"] is not None:
            s[1] = (s[1] or 0) + b["total_population"]
    keys = {(r["year"], r["state"]) for r in rows if r["summary_level"] == 40} | set(state_blocks)
    got = {(r.year, r.state): (r.reported_population, r.block_population, r.blocks, r.difference)
           for r in Q.state_reconciliation(spark, root).collect()}
    expected = {}
    for k in keys:
        rep, (n, bp) = reported.get(k), state_blocks.get(k, [0, None])
        expected[k] = (rep, bp, n, None if rep is None or bp is None else rep - bp)
    assert got == expected


def test_block_statistics(spark, root):
    blocks = [r for r in _area_rows(root, 750) if r["total_population"] is not None]
    groups = defaultdict(list)
    for b in blocks:
        groups[(b["year"], b["state"])].append(b)
    empty = {(r.year, r.state): (r.blocks, r.empty_blocks) for r in Q.empty_blocks_share(spark, root).collect()}
    assert empty == {k: (len(v), sum(b["total_population"] == 0 for b in v)) for k, v in groups.items()}
    largest = {(r.year, r.state, r.rank): (r.area_code, r.total_population)
               for r in Q.largest_blocks_per_state(spark, root).collect()}
    expected = {}
    for k, v in groups.items():
        for i, b in enumerate(sorted(v, key=lambda b: (-b["total_population"], b["area_code"]))[:5], 1):
            expected[(*k, i)] = (b["area_code"], b["total_population"])
    assert largest == expected
    centres = {(r.year, r.state): r for r in Q.population_center_by_state(spark, root).collect()}
    for k, v in groups.items():
        w = [b for b in v if b["total_population"] > 0 and b["latitude"] is not None
             and b["longitude"] is not None]
        if not w:
            assert k not in centres
            continue
        pop = sum(b["total_population"] for b in w)
        lat = sum(b["total_population"] * b["latitude"] for b in w) / pop
        assert centres[k].population == pop
        assert centres[k].center_latitude == pytest.approx(lat)


def test_county_growth_ranking(spark, root):
    from decimal import ROUND_HALF_UP, Decimal

    by_code = defaultdict(dict)
    for r in _area_rows(root, 50):
        if r["total_population"] is not None and r["year"] in (2000, 2020):
            by_code[r["area_code"]][r["year"]] = r
    per_state = defaultdict(list)
    for code, v in by_code.items():
        if 2000 in v and 2020 in v and v[2000]["total_population"] > 0:
            p0, p2 = v[2000]["total_population"], v[2020]["total_population"]
            pct = float(Decimal(repr((p2 - p0) / p0 * 100)).quantize(Decimal("0.1"), ROUND_HALF_UP))
            per_state[v[2020]["state"]].append((pct, code))
    expected = {}
    for state, items in per_state.items():
        for rank, (pct, code) in enumerate(sorted(items, key=lambda x: (-x[0], x[1])), 1):
            expected[code] = (state, pct, rank)
    got = {r.area_code: (r.state, r.pct_growth, r.rank)
           for r in Q.county_growth_ranking(spark, root).collect()}
    assert got == expected


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _minus(a, b):
    return None if a is None or b is None else a - b


@pytest.mark.parametrize("job, level, key", [
    (Q.county_reconciliation, 50, lambda r: r["area_code"][3:8]), (Q.state_reconciliation, 40, lambda r: r["state"])])
def test_reconciliations(spark, root, job, level, key):
    sums = defaultdict(lambda: ([], []))
    for i, rows in enumerate((_area_rows(root, level), _area_rows(root, 750))):
        for r in rows:
            sums[r["year"], key(r)][i].append(r["total_population"])
    expected = {k: (_sum(a), _sum(b), _minus(_sum(a), _sum(b))) for k, (a, b) in sums.items()}
    got = job(spark, root).collect()
    assert {tuple(r)[:2]: (r.reported_population, r.block_population, r.difference) for r in got} == expected
    if level == 40:
        assert {(r.year, r.state): r.blocks for r in got} == {k: len(b) for k, (_, b) in sums.items()}


def test_population_density_by_county(spark, root):
    people, land = defaultdict(list), defaultdict(list)
    for r in _area_rows(root, 750):
        people[r["year"], r["area_code"][3:8]].append(r["total_population"])
        land[r["year"], r["area_code"][3:8]].append(r["land_area"])
    got = {(r.year, r.county_code): r for r in Q.population_density_by_county(spark, root).collect()}
    assert got.keys() == people.keys()
    for k, r in got.items():
        km2 = _sum(land[k]) / 1e6
        assert (r.population, r.land_km2) == (_sum(people[k]), km2)
        assert r.density == (pytest.approx(r.population / km2) if km2 and r.population is not None else None)


def test_area_changes_between_censuses(spark, root):
    found = {y: {} for y in L.CENSUS_YEARS}
    for level in (140, 750):
        for r in _area_rows(root, level):
            found[r["year"]][r["area_code"]] = (r["state"], level, r["total_population"])
    expected = set()
    for a, b in ((2000, 2010), (2010, 2020)):
        for code in found[a].keys() ^ found[b].keys():
            state, level, people = found[a].get(code) or found[b][code]
            expected.add((a, b, code, state, level, "removed" if code in found[a] else "added", people))
    assert {tuple(r) for r in Q.area_changes_between_censuses(spark, root).collect()} == expected


def test_shares_and_totals_of_the_state_panel(spark, root):
    panel = []
    for year in L.CENSUS_YEARS:
        seg = plain.counts(root, year, 1, L.SUMMARY_COUNTS)
        for g in plain.geography(root, (year,)):
            if g["summary_level"] == 40:
                panel += [{**g, **c} for c in seg.get((g["state"], g["logrecno"]), [dict.fromkeys(L.SUMMARY_COUNTS)])]
    share = lambda r, c: r[c] / r["total_population"] if r["total_population"] and r[c] is not None else None
    races = [*L.RACE_COLUMNS, "hispanic"]
    assert {tuple(r) for r in Q.race_composition_by_state(spark, root).collect()} == {
        (r["state"], r["year"], r["total_population"], *[share(r, c) for c in races]) for r in panel}
    divisions = defaultdict(list)
    for r in panel:
        divisions[r["region"], r["division"], r["year"]].append(r["total_population"])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in Q.division_totals_by_year(spark, root).collect()} == {
        k: (_sum(v), len(v)) for k, v in divisions.items()}
    shares = defaultdict(dict)
    for r in panel:
        shares[r["state"]][r["year"]] = share(r, "hispanic")
    for r in Q.hispanic_share_change_by_state(spark, root).collect():
        own = shares.pop(r.state)
        assert (r.share_2000, r.share_2010, r.share_2020) == tuple(own.get(y) for y in L.CENSUS_YEARS)
        change = _minus(own.get(2020), own.get(2000))
        assert r.change_2000_to_2020 == (None if change is None else pytest.approx(change * 100))
    assert not shares


def test_detailed_extract_of_all_levels(spark, root):
    cells = {"adult_total_population": "P0040001", "housing_vacant": "H0010003"}
    counts = plain.counts(root, 2020, 2, cells)
    expected = Counter()
    for g in plain.geography(root, (2020,)):
        for c in counts.get((g["state"], g["logrecno"]), [dict.fromkeys(cells)]):
            expected[g["state"], g["logrecno"], g["summary_level"], g["name"], *c.values()] += 1
    got = Counter((r.state, r.logrecno, r.summary_level, r.name, r.adult_total_population, r.housing_vacant)
                  for r in Q.detailed_extract_all_levels_2020(spark, root).collect())
    assert got == expected


def test_tract_projection(spark, root):
    people = defaultdict(dict)
    for r in _area_rows(root, 140):
        if r["total_population"] is not None:
            people[r["area_code"]][r["year"]] = r["total_population"]
    whole = {code: p for code, p in people.items() if len(p) == 3}
    got = defaultdict(dict)
    for r in Q.tract_projection_2030(spark, root).collect():
        got[r.area_code][r.year] = r.population
    assert got.keys() == whole.keys()
    for code, p in whole.items():
        a, b, c = (p[y] for y in L.CENSUS_YEARS)
        assert {y: v for y, v in got[code].items() if y < 2030} == p
        if a and b:
            assert abs(got[code][2030] - (c ** 2 / b + c ** 1.5 / a ** 0.5) / 2) <= 1
