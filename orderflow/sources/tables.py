"""Read stored tables with their declared schemas, as batches or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema.

    The schema is never inferred, so a file with a drifted schema fails
    loudly instead of silently changing column types.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A table stored as one file: watch its folder for that file name.
            folder, _, file_name = path.rpartition("/")
            return reader.option("pathGlobFilter", file_name).parquet(folder)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
