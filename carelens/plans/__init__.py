"""Named analyses. Each job takes ``(spark, root)`` where ``root`` is the folder holding
the input tables as ``<table>.parquet``, and returns a DataFrame.

Jobs whose result is a stored table write it under the session's output root
(``carelens.session.job_dir``), replacing it on rerun, and return the stored table.
"""
