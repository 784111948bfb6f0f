"""Raw file sources and sinks, and the SQL form of the region-growth analysis."""

import os

import pytest

from decennial.plans import analyses
from decennial.sources import files
from tests.builders import fixed_geo, segment_line
from tests.test_analyses import panel

# Invented jurisdiction name with Latin-1 characters and a comma.
NAME = "Ærøville, Ñ"


def _write(folder, name, text, ending):
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(text.replace("\n", ending).encode("iso-8859-1"))
    return path


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r\r\n"])
def test_line_files_round_trip(spark, tmp_folder, ending):
    lines = [fixed_geo("AA", "040", "0000001", name=NAME, pop100=5),
             fixed_geo("AA", "050", "0000002", county="001", pop100=3)]
    _write(tmp_folder, "aageo2010.pl", "\n".join(lines) + "\n", ending)
    got = files.read_line_files(spark, tmp_folder).orderBy("line_no").collect()
    assert [r.line for r in got] == lines
    assert [r.line_no for r in got] == [1, 2]
    cut = files.fixed_width(files.read_line_files(spark, tmp_folder),
                            [("STUSAB", 7, 2), ("NAME", 227, 90), ("POP100", 319, 9)],
                            trim=True).orderBy("line_no").collect()
    assert (cut[0].STUSAB, cut[0].NAME, cut[0].POP100) == ("AA", NAME, "000000005")


def test_last_line_without_ending_and_blank_lines(spark, tmp_folder):
    _write(tmp_folder, "x.txt", "a\n\nb", "\r\n")
    got = files.read_line_files(spark, tmp_folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(1, "a"), (2, ""), (3, "b")]
    assert [r.line for r in files.drop_blank_lines(files.read_line_files(spark, tmp_folder))
            .orderBy("line_no").collect()] == ["a", "b"]


def test_tolerant_delimited(spark, tmp_folder):
    rows = ["1,2,3", "4,5", "", "6,7,8,9"]
    _write(tmp_folder, "seg.txt", "\n".join(rows) + "\n", "\n")
    got = files.delimited(files.read_line_files(spark, tmp_folder), ["a", "b", "c"], ",") \
        .orderBy("line_no").collect()
    assert [(r.a, r.b, r.c) for r in got] == [("1", "2", "3"), ("4", "5", None)]
    strict = files.delimited(files.read_line_files(spark, tmp_folder), ["a", "b", "c"], ",",
                             tolerant=False).collect()
    assert len(strict) == 1


def test_segment_line_fields(spark, tmp_folder):
    line = segment_line(2010, 1, "AA", "0000001", total=12)
    _write(tmp_folder, "aa000012010.pl", line + "\n", "\r\n")
    from decennial import layouts as L
    names = L.segment_field_names(1)
    got = files.delimited(files.read_line_files(spark, tmp_folder), names).first()
    assert got.P0010001 == "12" and got.LOGRECNO == "0000001"


def test_csv_sinks_and_headered_scan(spark, tmp_folder):
    df = panel(spark).where("year = 2020")
    target = os.path.join(tmp_folder, "csv")
    files.append_csv(df, target)
    files.append_csv(df, target)
    back = files.read_headered_csv(spark, target)
    assert back.count() == 2 * df.count()
    assert dict(back.dtypes)["total_population"] in ("int", "bigint")
    per_state = os.path.join(tmp_folder, "per_state")
    files.write_partitioned_csv(df.selectExpr("state", "'  padded ' AS note"), per_state)
    folders = sorted(n for n in os.listdir(per_state) if n.startswith("state="))
    assert folders == ["state=CA", "state=FL", "state=IL", "state=MI", "state=NY", "state=PA",
                       "state=PR", "state=TX"]
    notes = files.read_headered_csv(spark, per_state, schema="note string").collect()
    assert {r.note for r in notes} == {"  padded "}


@pytest.mark.parametrize("agg", ["max", "sum"])
def test_sql_form_matches_dataframe_form(spark, agg):
    df = panel(spark, legacy_2010_region=True)
    expected = [tuple(r) for r in analyses.fastest_growing_regions(df, agg=agg).collect()]
    got = [tuple(r) for r in analyses.fastest_growing_regions_sql(df, agg=agg).collect()]
    assert got == expected


def test_summary_csvs_of_both_layouts(spark, tmp_folder):
    # Made-up summary files in the two published layouts.
    labels = ["State Abv", "Summary Code", "Region", "Total Population", "White Alone",
              "African-American Alone", "American Indian and Alaska Native Alone", "Asian Alone",
              "Native Hawaiian/Pacific Islander Alone", "Other Alone", "Two or More Races",
              "Hispanic or Latino", "Not Hispanic or Latino", "year"]
    old = labels[:3] + ["Division"] + labels[3:]
    a = os.path.join(tmp_folder, "a")
    b = os.path.join(tmp_folder, "b")
    os.makedirs(a)
    os.makedirs(b)
    _write(a, "2010.csv", ",".join(old) + "\nAA,040,3,6,10,1,2,3,4,0,0,0,1,9,2010\n", "\r\n")
    _write(b, "2020.csv", ",".join(labels) + "\nAA,40,3,12,2,2,2,2,2,2,0,3,9,2020\n", "\n")
    rows = files.read_summary_csvs(spark, [a, b]).orderBy("year").collect()
    assert [(r.state, r.summary_level, r.region, r.division, r.total_population, r.year)
            for r in rows] == [("AA", 40, 3, 6, 10, 2010), ("AA", 40, 3, None, 12, 2020)]
