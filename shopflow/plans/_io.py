"""Helpers the jobs share: table access and the folder of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import configure, run_dir, signing_key
from shopflow.sources.tables import read_table


class Tables:
    """The shop's tables in one folder, read under their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    @property
    def key(self) -> str:
        return signing_key(self.spark)

    def out(self, job: str) -> str:
        return run_dir(self.spark, job)
