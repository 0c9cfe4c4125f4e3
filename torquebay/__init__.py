"""torquebay: a Spark-native batch pipeline for vehicle sales, recalls and macro series.

Three daily feeds go through the same stages as Spark jobs:

    land raw files -> validate -> clean -> quality gate -> stage -> star schema

* ``sources``   read the raw zones and the landed tables (sheet rows, series
                snapshots, recall JSON documents, path partition values).
* ``functions`` column expressions for the text rules (numbers, dates, month
                labels, white space, run-date parts).
* ``operators`` DataFrame -> DataFrame steps: cleaning, de-duplication,
                incremental anti joins, surrogate keys, quality rules, audits.
* ``sinks``     partitioned Parquet writers and raw-zone landing.
* ``plans``     whole-feed jobs, the warehouse loads and the analytical reports.
* ``streaming`` the same loads driven by Structured Streaming over landed files.
"""

__version__ = "0.1.0"
