"""Runnable jobs: each reads the shop's tables from a folder, runs its
operators and, where the job stores something, writes it below the cluster's
shared folder (``spark.checkpoint.dir``) and returns what it wrote.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``.
"""
