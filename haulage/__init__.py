"""haulage: bulk table movement on Spark.

Copy, refresh, export and load tables, partitions and query results;
align differing schemas; reconcile counts; number hierarchies as nested
sets.  Every operator takes and returns DataFrames or catalog tables and
leaves planning and execution to Spark.
"""

__version__ = "0.1.0"
