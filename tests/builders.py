"""Builders of small delivery tables for tests.

All jurisdictions, names, codes and counts produced here are made up for the
tests; the line shapes follow the delivery layouts.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from decennial import layouts as L

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def fixed_geo(stusab, sumlev, logrecno, region="1", division="2", state="01", county="",
              cousub="", tract="", blkgrp="", block="", name="Area", pop100=0, hu100=0,
              arealand=0, lat="+40.0000000", lon="-070.0000000") -> str:
    """A 500-character fixed-width geography line."""
    line = [" "] * L.GEO_LINE_LENGTH

    def put(start, width, value, pad_left=False):
        text = str(value)[:width]
        text = text.rjust(width, "0") if pad_left else text.ljust(width)
        line[start - 1:start - 1 + width] = list(text)

    put(1, 6, "PLST")
    put(7, 2, stusab)
    put(9, 3, sumlev)
    put(19, 7, logrecno)
    put(26, 1, region)
    put(27, 1, division)
    put(28, 2, state)
    put(30, 3, county)
    put(37, 5, cousub)
    put(55, 6, tract)
    put(61, 1, blkgrp)
    put(62, 4, block)
    put(199, 14, arealand, True)
    put(213, 14, 0, True)
    put(227, 90, name)
    put(319, 9, pop100, True)
    put(328, 9, hu100, True)
    put(337, 11, lat)
    put(348, 12, lon)
    return "".join(line)


def delimited_geo(stusab, sumlev, logrecno, region="1", division="2", state="01", county="",
                  cousub="", tract="", blkgrp="", block="", name="Area", pop100=0, hu100=0,
                  arealand=0, lat="+40.0000000", lon="-070.0000000") -> str:
    """A 97-field 2020 geography line."""
    f = [""] * L.GEO_FIELD_COUNT_2020
    f[0], f[1], f[2], f[7] = "PLST", stusab, sumlev, logrecno
    f[10], f[11], f[12], f[14], f[17] = region, division, state, county, cousub
    f[32], f[33], f[34] = tract, blkgrp, block
    f[84], f[85], f[86], f[87] = str(arealand), "0", name, name
    f[90], f[91], f[92], f[93] = str(pop100), str(hu100), lat, lon
    return "|".join(f)


def segment_line(year, segment, stusab, logrecno, cells: dict[str, int] | None = None,
                 total=None) -> str:
    """A count line whose cells are 0 except those given; ``total`` fills a
    consistent segment-1 line (all in the first race group, not Hispanic)."""
    names = L.segment_field_names(segment)
    values = ["PLST", stusab, "000", f"{segment:02d}", logrecno] + ["0"] * (len(names) - 5)
    cells = dict(cells or {})
    if total is not None:
        cells.update({"P0010001": total, "P0010002": total, "P0010003": total,
                      "P0020001": total, "P0020003": total})
    for name, value in cells.items():
        values[names.index(name)] = str(value)
    return L.segment_separator(year).join(values)


def zip_bytes(members: dict[str, str], ending: str = "\r\n") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text.replace("\n", ending).encode("iso-8859-1"))
    return buf.getvalue()


def write_tables(spark, folder, geo=(), counts=(), archives=(), pages=(), layout=()):
    """Write delivery tables as Parquet below ``folder``.

    geo: (source_path, line_no, year, loaded_at, text)        -> geo_lines (ISO-8859-1 bytes)
    counts: (source_path, line_no, year, segment, loaded_at, text) -> count_lines
    archives: (path, fetched_at, content)
    pages: (page_id, url, html)
    """
    geo_rows = [(i, p, n, y, t, s.encode("iso-8859-1")) for i, (p, n, y, t, s) in enumerate(geo, 1)]
    spark.createDataFrame(
        geo_rows, "record_id long, source_path string, line_no long, census_year int, "
        "loaded_at timestamp, line binary").write.parquet(f"{folder}/geo_lines.parquet")
    cnt_rows = [(i, p, n, y, g, t, s) for i, (p, n, y, g, t, s) in enumerate(counts, 1)]
    spark.createDataFrame(
        cnt_rows, "record_id long, source_path string, line_no long, census_year int, "
        "segment int, loaded_at timestamp, line string").write.parquet(
        f"{folder}/count_lines.parquet")
    arc_rows = [(i, p, t, c) for i, (p, t, c) in enumerate(archives, 1)]
    spark.createDataFrame(
        arc_rows, "archive_id long, path string, fetched_at timestamp, content binary"
    ).write.parquet(f"{folder}/archives.parquet")
    spark.createDataFrame(
        [(i, u, T0, h) for i, u, h in pages],
        "page_id long, url string, fetched_at timestamp, html string").write.parquet(
        f"{folder}/census_pages.parquet")
    spark.createDataFrame(
        list(layout), "field_id int, census_year int, record_type string, position int, "
        "field_name string, start int, width int").write.parquet(
        f"{folder}/layout_fields.parquet")
