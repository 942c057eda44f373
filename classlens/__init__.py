"""Spark analytics for school open data.

The package turns yearly extracts of a school registry, textbook adoptions per class and
enrolment counts into clean tables, reports which schools adopt the textbooks of the
alternative activity to religious instruction, measures how well the extracts match the
registry, and flags schools whose participation share jumps implausibly between years.

Layout:

* ``sources``   -- reading the extract tables and CSV files, writing yearly tables.
* ``functions`` -- column expressions (count decoding, change measures, text formats).
* ``operators`` -- DataFrame-to-DataFrame steps: cleaning, reports, anomaly check, audits.
* ``plans``     -- the named queries and end-to-end jobs, each a function of
  ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the report, the load audit and the
  restatement merge.
"""

__version__ = "0.5.0"

__all__ = ["config", "__version__"]
