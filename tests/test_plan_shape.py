"""Physical plan shape of every job: no pairwise joins, Python only where
needed, and no work forced into a single partition."""

import contextlib
import io
import os
import re

import pytest

from decennial import queries as Q
# Jobs whose result is one small global aggregate per published set.
GLOBAL_AGGREGATES = {"publish_analysis_results"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_long_cells_split_each_line_once(spark, data_dir):
    plan = _plan(Q.segment_counts_long(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("split(") == 5  # one for each year and segment


@pytest.mark.parametrize("segment", [1, 2])
def test_converted_cells_are_gathered_before_they_become_rows(spark, data_dir, segment):
    job = getattr(Q, f"full_width_segment{segment}_2010")
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "Join" not in plan
    assert re.search(r"Arguments: posexplode\(_cells", plan)
