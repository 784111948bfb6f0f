"""decennial: Spark jobs for census redistricting deliveries.

The package turns raw census deliveries (fixed-width and delimited line
files, ZIP archives and the published file-structure pages) into typed
geography and count tables, builds the per-state summary panel, and runs
the population analyses on it.  Every job is a lazy chain of DataFrame
transformations; nothing passes through the Spark driver.

Layout:

* ``sources``   - raw tables, line decoding and parsing, ZIP expansion, HTML
* ``functions`` - reusable Column expressions (fields, growth, projection)
* ``operators`` - reusable DataFrame operators (top-k, period alignment, ...)
* ``plans``     - the jobs: summaries, analyses, area tables, checks, extracts
* ``sinks``     - publishing, partitioned writes and resumable file loads
* ``streaming`` - the incremental area table over arriving lines
"""

from decennial.session import build_session, work_root

__all__ = ["build_session", "work_root"]
