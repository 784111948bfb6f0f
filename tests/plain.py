"""Plain-Python versions of the delivery rules, used as brute-force references.

They read the Parquet tables with pyarrow and apply the rules line by line,
independently of the Spark code.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow.parquet as pq

from decennial import layouts as L


def table(root, name, columns=None):
    return pq.read_table(os.path.join(root, f"{name}.parquet"), columns=columns).to_pylist()


def archive_lines(root):
    """(archive row, member, line_no, line) of every readable archive."""
    for r in table(root, "archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(r["content"]))
            members = [(m.filename, archive.read(m).decode("iso-8859-1"))
                       for m in archive.infolist() if not m.is_dir()]
        except Exception:
            continue
        for member, text in members:
            parts = re.split(r"\r*\n", text)
            if parts and parts[-1] == "":
                parts.pop()
            for i, line in enumerate(parts, 1):
                yield r, member, i, line


def geo_texts(root, year):
    """Kept geography line texts of one year (set: identical lines once)."""
    out = set()
    if year == 2000:
        for _, member, _, line in archive_lines(root):
            if re.search(r"(^|/)[A-Za-z]{2}geo\.upl$", member):
                line = line.rstrip("\r")
                if len(line) == 500:
                    out.add(line)
        return out
    for r in table(root, "geo_lines", ["census_year", "line"]):
        if r["census_year"] != year:
            continue
        text = r["line"].decode("iso-8859-1")
        text = text[:-1] if text.endswith("\r") else text
        if year == 2020:
            if len(text.split("|")) == 97:
                out.add(text)
        elif len(text) == 500:
            out.add(text)
    return out


def _int(v):
    v = v.strip()
    try:
        return int(v)
    except ValueError:
        return None


def _float(v):
    v = v.strip()
    try:
        return float(v)
    except ValueError:
        return None


def _text(v):
    v = v.strip(" ")
    return v or None


def parse_geo(text, year):
    """Typed geography record (dict) of a kept line."""
    if year == 2020:
        f = text.split("|")
        get = {name: (f[idx] if idx is not None else "") for name, (_, idx) in L.GEO_FIELDS.items()}
    else:
        get = {name: (text[fx[0] - 1:fx[0] - 1 + fx[1]] if fx else "")
               for name, (fx, _) in L.GEO_FIELDS.items()}
    rec = {"year": year}
    for name, raw in get.items():
        if name in L.GEO_INT:
            rec[name] = _int(raw)
        elif name in L.GEO_LONG:
            rec[name] = _int(raw)
        elif name in L.GEO_DOUBLE:
            rec[name] = _float(raw)
        else:
            rec[name] = _text(raw)
    return rec


def geography(root, years=L.CENSUS_YEARS):
    return [parse_geo(t, y) for y in years for t in geo_texts(root, y)]


def count_texts(root, year, segment):
    """Kept count line texts of a year and segment (identical lines once)."""
    sep = L.segment_separator(year)
    n = L.segment_field_count(segment)
    if year == 2000:
        lines = [line for _, member, _, line in archive_lines(root)
                 if re.search(r"(^|/)[A-Za-z]{2}00001\.upl$", member)]
    else:
        lines = [r["line"] for r in table(root, "count_lines", ["census_year", "segment", "line"])
                 if r["census_year"] == year and r["segment"] == segment]
    out = set()
    for line in lines:
        line = line[:-1] if line.endswith("\r") else line
        f = line.split(sep)
        if len(f) == n and all(re.fullmatch(r"[0-9]+", v) for v in f[5:]):
            out.add(line)
    return out


def counts(root, year, segment, cells):
    """{(state, logrecno): [dict of cells, ...]} of kept count lines."""
    names = L.segment_field_names(segment)
    out = defaultdict(list)
    for text in count_texts(root, year, segment):
        f = text.split(L.segment_separator(year))
        out[(f[1].strip(), f[4].strip())].append({c: int(f[names.index(cell)])
                                                   for c, cell in cells.items()})
    return out


class _Cells(HTMLParser):
    """Table cells by (table_no, row_no, col_no), as raw inner HTML text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells = []
        self.table = -1
        self.row = -1
        self.col = -1
        self.current = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table += 1
            self.row = -1
        elif tag == "tr":
            self.row += 1
            self.col = -1
        elif tag == "td":
            self.col += 1
            self.current = []

    def handle_endtag(self, tag):
        if tag == "td" and self.current is not None:
            self.cells.append((self.table, self.row, self.col, "".join(self.current).strip()))
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current.append(data)


def table_cells(html):
    parser = _Cells()
    parser.feed(html)
    return parser.cells


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href" and value is not None:
                    self.hrefs.append(value)


def links(html):
    parser = _Links()
    parser.feed(html)
    return parser.hrefs
