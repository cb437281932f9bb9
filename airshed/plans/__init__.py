"""Named queries: functions of ``(spark, data_dir)`` that run one library component over the landing tables.

Queries that write output use a new warehouse under ``spark.checkpoint.dir`` and leave ``data_dir`` unchanged.
The ``*_sql`` modules provide reference implementations in plain DuckDB SQL, and the tests compare the results.
"""
