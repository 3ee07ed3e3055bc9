"""End-to-end jobs: each reads the stored tables from a folder, runs operators,
writes its sinks where it has any, and returns its result as a DataFrame.

Every job takes ``(spark, folder)``; output goes to a fresh run folder under the
session's shared ``spark.checkpoint.dir``.
"""
