"""Ready-made jobs over a folder of Parquet tables, one function per job.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Where the
result can be stated in SQL, the module holds it as a constant named after
the job (``<JOB>_SQL``) for comparison with an independent engine.
"""
