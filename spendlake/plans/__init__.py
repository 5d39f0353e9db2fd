"""Runnable jobs ``(spark, data_dir, ...) -> DataFrame`` over the landed
tables, with reference SQL beside the jobs that have an exact result."""
