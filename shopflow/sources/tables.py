"""Parquet tables read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reads, is a folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(jpath) and files.getFileStatus(jpath).isDirectory()


def read_stream(spark: SparkSession, source_dir: str, name: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` landing in ``source_dir``.

    ``pattern`` selects file names inside the folder (default: every file),
    e.g. ``"requests.parquet"`` when the table is one file among others. Where that is
    itself a folder of part files, those are streamed.
    """
    if pattern and is_folder(spark, f"{source_dir}/{pattern}"):
        source_dir, pattern = f"{source_dir}/{pattern}", None
    reader = spark.readStream.schema(TABLES[name])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)
