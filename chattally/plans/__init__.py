"""Named queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and return the
job's stored output. Most queries have a matching ``*_SQL`` constant: an independent reference
implementation in DuckDB SQL that the tests compare results against.
"""
