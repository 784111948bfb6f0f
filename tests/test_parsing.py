"""Parsing of invented deliveries with faulty lines, copies and archives."""

import datetime as dt

import pytest

from decennial import queries as Q
from decennial.plans import summaries
from decennial.sources import Deliveries, lines
from decennial.sources.archives import archive_member_lines, unreadable_archives
from tests.builders import T0, delimited_geo, fixed_geo, segment_line, write_tables, zip_bytes

T1 = T0 + dt.timedelta(days=1)
# Invented jurisdiction with a Latin-1 name containing a comma.
NAME = "Ærøville, Ñ"


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    g10 = "pl2010/batch000/aa2010.pl/aageo2010.pl"
    aa040 = fixed_geo("AA", "040", "0000001", region="3", name=NAME, pop100=100)
    aa050 = fixed_geo("AA", "050", "0000002", region="3", county="001", pop100=61)
    geo_lines = [aa040, aa050 + "\r", aa050[:300], aa050 + "XYZ", aa050, ""]
    geo = [(g10, i, 2010, t, s) for t in (T0, T1) for i, s in enumerate(geo_lines, 1)]
    geo.append(("pl2010/batch000/bb2010.pl/bbgeo2010.pl", 1, 2010, T0,
                fixed_geo("BB", "040", "0000001", region="4", state="02", pop100=50)))
    g20 = "pl2020/batch000/aa2020.pl/aageo2020.pl"
    geo += [(g20, 1, 2020, T0, delimited_geo("AA", "040", "0000001", region="3", pop100=120)),
            (g20, 2, 2020, T0, "|".join(["x"] * 96))]
    c10 = "pl2010/batch000/aa2010.pl/aa000012010.pl"
    seg = [segment_line(2010, 1, "AA", "0000002", total=60),
           segment_line(2010, 1, "AA", "0000001", total=100),
           segment_line(2010, 1, "AA", "0000003", total=7) + ",X",
           segment_line(2010, 1, "AA", "0000009", total=5),
           segment_line(2010, 1, "AA", "0000001", total=100)]
    counts = [(c10, i, 2010, 1, T0, s) for i, s in enumerate(seg, 1)]
    c20 = "pl2020/batch000/aa2020.pl/aa000012020.pl"
    bad = segment_line(2020, 1, "AA", "0000002", total=1).replace("|1|", "|1a|", 1)
    counts += [(c20, 1, 2020, 1, T0, segment_line(2020, 1, "AA", "0000001", total=120)),
               (c20, 2, 2020, 1, T0, bad)]
    geo00 = zip_bytes({"aageo.upl": fixed_geo("AA", "040", "0000001", region="3", pop100=90)
                       + "\n"}, ending="\r\r\n")
    seg00 = zip_bytes({"aa00001.upl": segment_line(2000, 1, "AA", "0000001", total=90) + "\n",
                       "readme.txt": "made-up notes\n"})
    broken = zip_bytes({"bbgeo.upl": fixed_geo("BB", "040", "0000001") + "\n"})[:40]
    archives = [("pl2000/batch000/aa/aageo.upl.zip", T0, geo00),
                ("pl2000/batch000/aa/aageo.upl.zip", T1, geo00),
                ("pl2000/batch000/aa/aa00001.upl.zip", T0, seg00),
                ("pl2000/batch000/bb/bbgeo.upl.zip", T0, broken)]
    write_tables(spark, folder, geo=geo, counts=counts, archives=archives)
    return Deliveries(spark, folder)


def rows_by_state(df):
    return {r.state: r.asDict() for r in df.collect()}


def test_state_summary_2010(deliveries):
    got = rows_by_state(summaries.state_summary(deliveries, 2010))
    assert set(got) == {"AA", "BB"}
    aa = got["AA"]
    assert (aa["summary_level"], aa["region"], aa["total_population"], aa["white"],
            aa["hispanic"], aa["not_hispanic"], aa["year"]) == (40, 3, 100, 100, 0, 100, 2010)
    assert got["BB"]["region"] == 4 and got["BB"]["total_population"] is None


def test_state_summary_2020_and_2000(deliveries):
    got = rows_by_state(summaries.state_summary(deliveries, 2020))
    assert got["AA"]["total_population"] == 120 and got["AA"]["region"] == 3
    got = rows_by_state(summaries.state_summary(deliveries, 2000))
    assert set(got) == {"AA"}
    assert got["AA"]["total_population"] == 90


def test_geography_decodes_latin1_and_keeps_alignment(deliveries):
    geo = lines.geography(deliveries, (2010,)).collect()
    aa = {r.logrecno: r for r in geo if r.state == "AA"}
    assert aa["0000001"].name == NAME and aa["0000001"].pop100 == 100
    assert sorted(aa) == ["0000001", "0000002"]


def test_archive_lines_and_unreadable(deliveries):
    rows = archive_member_lines(deliveries.archives).collect()
    geo = [r for r in rows if r.member == "aageo.upl"]
    assert len(geo) == 2 and all(len(r.line) == 500 for r in geo)
    assert {r.member for r in rows} == {"aageo.upl", "aa00001.upl", "readme.txt"}
    bad = unreadable_archives(deliveries.archives).collect()
    assert [r.path for r in bad] == ["pl2000/batch000/bb/bbgeo.upl.zip"]


def test_area_panel_codes(spark, deliveries):
    rows = Q.area_population_panel(spark, deliveries.root).collect()
    codes = {(r.year, r.area_code): r.total_population for r in rows}
    assert codes[(2010, "04001")] == 100
    assert codes[(2010, "05001001")] == 60
    assert codes[(2000, "04001")] == 90


def test_summary_load_is_idempotent_and_sets_rejects_aside(spark, deliveries):
    first = sorted(tuple(r) for r in Q.state_summary_2010(spark, deliveries.root).collect())
    again = sorted(tuple(r) for r in Q.state_summary_2010(spark, deliveries.root).collect())
    assert first == again and len(first) == 2
    Q.state_summary_2000(spark, deliveries.root).collect()
    rejected = Q._store(spark, "rejected_lines", deliveries.root)
    reasons = {(r.year, r.table, r.reason) for r in spark.read.parquet(rejected).collect()}
    assert (2010, "geo_lines", "wrong_length") in reasons
    assert (2000, "archives", "unreadable_archive") in reasons


def test_extract_load_is_idempotent(spark, deliveries):
    first = Q.detailed_extract_2010(spark, deliveries.root).collect()
    again = Q.detailed_extract_2010(spark, deliveries.root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert {(r.state, r.logrecno, r.total_population) for r in first} == {
        ("AA", "0000001", 100), ("AA", "0000002", 60), ("BB", "0000001", None)}


def test_member_line_endings():
    import io
    import zipfile

    from decennial.sources.archives import iter_member_lines

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.txt", b"one\r\r\ntwo\r\nthree\n\nlast\r")
        z.writestr("b.txt", b"x\n")
    archive = zipfile.ZipFile(io.BytesIO(buf.getvalue()))
    assert list(iter_member_lines(archive, archive.getinfo("a.txt"))) == [
        "one", "two", "three", "", "last\r"]
    assert list(iter_member_lines(archive, archive.getinfo("b.txt"))) == ["x"]


def test_upsert_merge_replay_equals_one_merge(spark, data_dir, tmp_folder):
    import os

    from pyspark.sql import functions as F

    from decennial.plans import loads

    d = Deliveries(spark, os.path.join(data_dir, "sf0.001"))
    times = sorted(r[0] for r in d.geo_lines.select("loaded_at").distinct().collect())
    middle = times[len(times) // 2]
    replayed = f"{tmp_folder}/replayed"
    early = loads.summary_upsert_merge(d.as_of(middle), replayed)
    assert early.where(F.col("last_loaded_at") > F.lit(middle)).count() == 0
    final = loads.summary_upsert_merge(d, replayed)
    once = loads.summary_upsert_merge(d, f"{tmp_folder}/once")
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    again = loads.summary_upsert_merge(d, replayed)
    assert again.count() == once.count()


def test_results_survive_a_later_publish_of_the_same_name(spark, data_dir):
    import os

    root = os.path.join(data_dir, "sf0.001")
    first = Q.top_state_history(spark, root)
    second = Q.top_state_history(spark, root)
    Q.publish_analysis_results(spark, root).collect()
    assert first.collect() == second.collect()
    rows = first.collect()
    assert [(r.year, r.total_population) for r in rows] == sorted(
        (r.year, r.total_population) for r in rows)


def test_first_records_count_identical_lines_once(spark, deliveries):
    rows = Q.first_records_per_file(spark, deliveries.root, n=3).collect()
    got = sorted((r.year, r.state, r.logrecno) for r in rows)
    assert got == [(2000, "AA", "0000001"), (2010, "AA", "0000001"), (2010, "AA", "0000002"),
                   (2010, "BB", "0000001"), (2020, "AA", "0000001")]
