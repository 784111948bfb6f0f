"""Files that come in late, damaged archive members and doubled line endings (all made up)."""

import datetime as dt

import zipfile
import io

from pyspark.sql import functions as F

from decennial.plans import loads
from decennial.sources import archives, lines
from decennial.sources.tables import Deliveries
from tests.builders import T0, fixed_geo, segment_line, write_tables, zip_bytes

GEO = [("pl2010/b1/ab2010.pl/abgeo2010.pl", 1, 2010, T0, fixed_geo("AB", "040", "0000001", pop100=100))]
COUNTS = [("pl2010/b1/ab2010.pl/ab000012010.pl", 1, 2010, 1, T0 + dt.timedelta(days=1),
           segment_line(2010, 1, "AB", "0000001", total=100))]


def test_counts_after_geography(spark, tmp_folder):
    write_tables(spark, f"{tmp_folder}/first", geo=GEO)
    write_tables(spark, f"{tmp_folder}/second", geo=GEO, counts=COUNTS)
    for load in (loads.load_state_summary, loads.load_detailed_extract):
        paths = f"{tmp_folder}/{load.__name__}", f"{tmp_folder}/rejected"
        run = lambda folder, table=paths[0]: load(Deliveries(spark, f"{tmp_folder}/{folder}"), 2010, table, paths[1]).collect()
        assert [r.total_population for r in run("first")] == [None]
        late = run("second")
        assert late == run("second", f"{paths[0]}-fresh") and [r.total_population for r in late] == [100]
        assert run("second") == late


def test_nothing_delivered_gives_empty_tables(spark, tmp_folder):
    write_tables(spark, f"{tmp_folder}/none")
    d = Deliveries(spark, f"{tmp_folder}/none")
    assert loads.load_state_summary(d, 2010, f"{tmp_folder}/s", f"{tmp_folder}/r").count() == 0
    assert loads.load_detailed_extract(d, 2020, f"{tmp_folder}/e", f"{tmp_folder}/r").count() == 0
    assert loads.incremental_file_load(d, f"{tmp_folder}/l").count() == 0


def test_good_members_of_a_damaged_archive(spark):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("bad.txt", "some text that will be damaged " * 50)
        archive.writestr("good.txt", "one\ntwo\n")
    damaged = bytearray(content.getvalue())
    damaged[40:60] = b"\xff" * 20
    rows = [(1, "a.zip", T0, bytes(damaged)), (2, "b.zip", T0, zip_bytes({"c.txt": "three\n"})), (3, "c.zip", T0, b"PK")]
    frame = spark.createDataFrame(rows, "archive_id long, path string, fetched_at timestamp, content binary")
    assert sorted(r.line for r in archives.archive_member_lines(frame).collect()) == ["one", "three", "two"]
    errors = {r.archive_id: r.error for r in archives.unreadable_archives(frame).collect()}
    assert errors == {1: "corrupt member bad.txt", 3: "BadZipFile"}


def test_archives_of_one_file_are_dealt_over_tasks(spark):
    rows = [(i, f"{i}.zip", T0, zip_bytes({"a.txt": f"{i}\r\n"})) for i in range(40)]
    frame = spark.createDataFrame(rows, "archive_id long, path string, fetched_at timestamp, content binary").coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")    # so small an input would be joined into one task again
    try:
        found = archives.expand_archives(frame).select("archive_id", "line", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.archive_id, r.line) for r in found) == [(i, str(i)) for i in range(40)]
    assert len({r.task for r in found}) > 1


def test_exactly_one_carriage_return_is_cut(spark, tmp_folder):
    path, _, year, segment, when, line = COUNTS[0]
    endings = ["", "\r", "\r\r"]
    write_tables(spark, f"{tmp_folder}/cr",
                 geo=[(GEO[0][0], n, 2010, T0, GEO[0][4] + e) for n, e in enumerate(endings)],
                 counts=[(path, n, year, segment, when, line + e) for n, e in enumerate(endings)])
    d = Deliveries(spark, f"{tmp_folder}/cr")
    assert sorted(r.line_no for r in lines.kept_count_text(d, 2010, 1).collect()) == [0, 1]
    assert sorted(r.line_no for r in lines.geography_lines(d, (2010,)).collect()) == [0, 1]


def test_lines_are_cut_and_split_no_further_than_needed(spark, tmp_folder, capsys):
    write_tables(spark, f"{tmp_folder}/cut", geo=GEO, counts=COUNTS)
    d = Deliveries(spark, f"{tmp_folder}/cut")
    cells = lines.parse_counts(lines.kept_count_text(d, 2010, 1), 2010, 1, {"total": "P0010001"})
    assert [(r.state, r.logrecno, r.total) for r in cells.collect()] == [("AB", "0000001", 100)]
    cells.explain()
    assert ", -1)" not in capsys.readouterr().out
    for table in (cells, lines.geography_lines(d)):
        table.explain()
        assert "regexp_replace" not in capsys.readouterr().out
