"""shockpanel: Spark jobs that measure how a shock shows up in country-level panels.

The package is organised the way a Spark data team would lay out a job library:

* ``sources``   - declared schemas and readers for the raw tables and the file formats they arrive in
* ``functions`` - Column expressions (safe division, strict date parsing, labels, bands)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling, reshaping, joins,
  aggregates, rolling windows, ranking)
* ``plans``     - the analyses themselves, one module per domain, each exposing ``*_job(spark, tables_dir)``
  entry points that read the raw tables from a folder and return the result DataFrame
* ``streaming`` - Structured Streaming jobs over published report files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
