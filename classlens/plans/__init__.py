"""Named queries and jobs; each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the extract tables as ``<name>.parquet``. Jobs that write tables keep them
below the session's checkpoint directory (see ``classlens.sources.storage``).
"""
