"""monthgrid: a Spark engine for monthly indicator reports.

Sites fill yearly workbooks by hand: one sheet, a label in the first column and
January to December across.  monthgrid turns those sheets into one long table of
observations (one row per site, source file, month and indicator), audits every
file for completeness, folds uploaded corrections in incrementally, and answers
the dashboard questions (volume by area, correlation, conversion funnels,
bottlenecks, seasonality) as lazy DataFrame functions.

Layout:

* ``functions``  column expressions (text cleaning, cell parsing, calendar, formats)
* ``sources``    table loading, the XLSX decoder, discovery and sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs of ``(spark, tables_dir)`` that read the tables
* ``streaming``  Structured Streaming jobs over landing workbooks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
