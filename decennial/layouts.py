"""Record layouts of the redistricting deliveries.

Geography records are fixed-width in 2000 and 2010 (500 characters, one
layout for both years) and ``|``-delimited in 2020 (97 fields).  Count
segments are delimited (``,`` before 2020, ``|`` in 2020) and start with five
identifier fields followed by the count cells of their tables.
"""

from __future__ import annotations

FIXED_WIDTH_YEARS = (2000, 2010)
DELIMITED_YEAR = 2020
CENSUS_YEARS = (2000, 2010, 2020)
GEO_LINE_LENGTH = 500
GEO_FIELD_COUNT_2020 = 97

# Geography fields used by the jobs: (1-based start, width) in the fixed-width
# layout, and the 0-based field number in the 2020 delimited layout.
GEO_FIELDS = {
    "state": ((7, 2), 1),            # STUSAB
    "summary_level": ((9, 3), 2),    # SUMLEV
    "logrecno": ((19, 7), 7),        # LOGRECNO
    "region": ((26, 1), 10),         # REGION
    "division": ((27, 1), 11),       # DIVISION
    "state_code": ((28, 2), 12),     # STATE
    "county": ((30, 3), 14),         # COUNTY
    "cousub": ((37, 5), 17),         # COUSUB
    "tract": ((55, 6), 32),          # TRACT
    "block_group": ((61, 1), 33),    # BLKGRP
    "block": ((62, 4), 34),          # BLOCK
    "land_area": ((199, 14), 84),    # AREALAND
    "water_area": ((213, 14), 85),   # AREAWATR
    "base_name": (None, 86),         # BASENAME (2020 only)
    "name": ((227, 90), 87),         # NAME
    "pop100": ((319, 9), 90),        # POP100
    "hu100": ((328, 9), 91),         # HU100
    "latitude": ((337, 11), 92),     # INTPTLAT
    "longitude": ((348, 12), 93),    # INTPTLON
}

GEO_TEXT = ("state", "logrecno", "state_code", "county", "cousub", "tract",
            "block_group", "block", "base_name", "name")
GEO_INT = ("summary_level", "region", "division")
GEO_LONG = ("land_area", "water_area", "pop100", "hu100")
GEO_DOUBLE = ("latitude", "longitude")

# Summary levels.
STATE_LEVEL = 40
COUNTY_LEVEL = 50
COUSUB_LEVEL = 60
TRACT_LEVEL = 140
BLOCK_GROUP_LEVEL = 150
BLOCK_LEVEL = 750

# Count segments: the five identifier fields, then the tables of each segment
# as (table prefix, number of cells).  Cell names are prefix + 4-digit number.
SEGMENT_ID_FIELDS = ("FILEID", "STUSAB", "CHARITER", "CIFSN", "LOGRECNO")
SEGMENT_TABLES = {
    1: (("P001", 71), ("P002", 73)),
    2: (("P003", 71), ("P004", 73), ("H001", 3)),
    3: (("P005", 10),),
}
SEGMENTS_BY_YEAR = {2000: (1,), 2010: (1, 2), 2020: (1, 2, 3)}


def segment_field_names(segment: int) -> list[str]:
    """All field names of a segment, in delivery order."""
    names = list(SEGMENT_ID_FIELDS)
    for prefix, cells in SEGMENT_TABLES[segment]:
        names.extend(f"{prefix}{i:04d}" for i in range(1, cells + 1))
    return names


def segment_field_count(segment: int) -> int:
    return len(SEGMENT_ID_FIELDS) + sum(n for _, n in SEGMENT_TABLES[segment])


def segment_position(segment: int, cell: str) -> int:
    """0-based field position of a count cell such as ``P0010001``."""
    return segment_field_names(segment).index(cell)


def segment_of(cell: str) -> int:
    """The segment that carries a count cell."""
    for segment, tables in SEGMENT_TABLES.items():
        if any(cell.startswith(prefix) for prefix, _ in tables):
            return segment
    raise KeyError(cell)


def segment_separator(year: int) -> str:
    return "|" if year == DELIMITED_YEAR else ","


# State summary: output column -> segment-1 cell.
SUMMARY_COUNTS = {
    "total_population": "P0010001",
    "white": "P0010003",
    "african_american": "P0010004",
    "american_indian": "P0010005",
    "asian": "P0010006",
    "pacific_islander": "P0010007",
    "other_race": "P0010008",
    "two_or_more_races": "P0010009",
    "hispanic": "P0020002",
    "not_hispanic": "P0020003",
}
SUMMARY_COLUMNS = ("state", "summary_level", "region", *SUMMARY_COUNTS, "year")
RACE_COLUMNS = ("white", "african_american", "american_indian", "asian",
                "pacific_islander", "other_race", "two_or_more_races")

# Display labels of the published state summary, in column order.
SUMMARY_DISPLAY_LABELS = (
    "State Abv", "Summary Code", "Region", "Total Population", "White Alone",
    "African-American Alone", "American Indian and Alaska Native Alone", "Asian Alone",
    "Native Hawaiian/Pacific Islander Alone", "Other Alone", "Two or More Races",
    "Hispanic or Latino", "Not Hispanic or Latino", "year",
)
# Column names used when the labelled files are read back.
SUMMARY_EXPORT_NAMES = (
    "state_abv", "summary_code", "region", "total_population", "white_alone",
    "african_american_alone", "american_indian_alaska_native_alone", "asian_alone",
    "pacific_islander_alone", "other_alone", "two_or_more_races", "hispanic_or_latino",
    "not_hispanic_or_latino", "year",
)

# Detailed extract: the 15 population cells of the Hispanic-origin-by-race
# table (total, Hispanic, not Hispanic, then races within not Hispanic), by
# cell number.  Segment 1 uses table P002, segment 2 the adult table P004.
EXTRACT_POPULATION = (
    ("total_population", 1), ("hispanic", 2), ("not_hispanic", 3), ("nh_one_race", 4),
    ("nh_white", 5), ("nh_african_american", 6), ("nh_american_indian", 7),
    ("nh_asian", 8), ("nh_pacific_islander", 9), ("nh_other_race", 10),
    ("nh_two_or_more_races", 11), ("nh_three_races", 28), ("nh_four_races", 49),
    ("nh_five_races", 65), ("nh_six_races", 72),
)
EXTRACT_HOUSING = (("housing_total", "H0010001"), ("housing_occupied", "H0010002"),
                   ("housing_vacant", "H0010003"))
# Group quarters by type, cells P0050001-P0050010 in order.
EXTRACT_GROUP_QUARTERS = (
    "gq_total", "gq_institutional", "gq_adult_correctional", "gq_juvenile", "gq_nursing",
    "gq_other_institutional", "gq_noninstitutional", "gq_college", "gq_military",
    "gq_other_noninstitutional",
)
EXTRACT_GEO = ("state", "logrecno", "summary_level", "region", "division", "land_area",
               "water_area", "base_name", "name", "housing_units", "latitude", "longitude")


def extract_count_cells() -> dict[str, str]:
    """Detailed-extract count column -> segment cell, in column order."""
    cells = {name: f"P002{n:04d}" for name, n in EXTRACT_POPULATION}
    cells.update({f"adult_{name}": f"P004{n:04d}" for name, n in EXTRACT_POPULATION})
    cells.update(dict(EXTRACT_HOUSING))
    cells.update({name: f"P005{i:04d}" for i, name in enumerate(EXTRACT_GROUP_QUARTERS, 1)})
    return cells


def extract_columns() -> list[str]:
    return [*EXTRACT_GEO, *extract_count_cells(), "year"]
