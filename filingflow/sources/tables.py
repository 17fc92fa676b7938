"""Reading and writing the stored layers.

Raw tables are all-text and partitioned by the integer value of their
``funding_year``, whose text is stored as it came. Reads always pass an explicit
schema: without one, an empty table cannot be read at all.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingflow.schemas import (
    API_PAGES_SCHEMA, RAW_BASIC_SCHEMA, RAW_SERVICES_SCHEMA, all_string_schema,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_raw_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_basic", RAW_BASIC_SCHEMA)


def read_raw_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_services", RAW_SERVICES_SCHEMA)


def read_api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_pages", API_PAGES_SCHEMA)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="filingflow-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    path = f"{shared_dir(spark)}/filingflow/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    For loops: a table on disk has its true size. A checkpoint has the planner's estimate, which
    multiplies with each join, until planning the next round takes longer than running it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def history_path(spark: SparkSession, name: str) -> str:
    """A table kept across runs under the shared folder, for appended audit rows."""
    return f"{shared_dir(spark)}/filingflow/history/{name}"


def append_history(spark: SparkSession, df: DataFrame, name: str, time_col: str) -> DataFrame:
    """Append ``df`` with a run id and the run time to history table ``name``; return this run's rows."""
    run_id = uuid.uuid4().hex
    path = history_path(spark, name)
    (df.withColumn("run_id", F.lit(run_id)).withColumn(time_col, F.current_timestamp())
       .write.mode("append").parquet(path))
    return spark.read.parquet(path).where(F.col("run_id") == run_id).drop("run_id", time_col)


#: The setting for how many files a task may write at once.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

#: Partition column of the raw tables: the funding year as an integer, NULL where the text is none.
YEAR_PARTITION = "year_partition"


def integer_year(c: str = "funding_year") -> Column:
    """The integer that a year's text stands for, surrounding space ignored; NULL if none."""
    return F.trim(F.col(c)).try_cast("int")


def write_by_year(df: DataFrame, path: str, dynamic: bool) -> None:
    """Write raw rows partitioned by integer year; ``dynamic`` replaces only the years in ``df``."""
    write_partitioned(df.withColumn(YEAR_PARTITION, integer_year()), path, YEAR_PARTITION, dynamic)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "funding_year",
                      dynamic: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    ``dynamic`` replaces only the partitions present in ``df`` and keeps every
    other partition's files; otherwise the whole path is replaced. The mode is
    set on the writer, never taken from the session, whose default is static.

    Tasks keep a file open for each of the few partitions. With one file at a
    time, as is the default, each task would first sort all its rows in memory.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "100")
    try:
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
           .partitionBy(partition_col)
           .parquet(path))
    finally:
        conf.set(OPEN_FILES, before)


def read_by_year(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by :func:`write_by_year`: ``columns``, all text, then the partition's year.

    A path that was never written reads as an empty table with these columns.
    """
    schema = all_string_schema(columns).add(YEAR_PARTITION, T.IntegerType())
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_partitioned_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of a table written by :func:`write_by_year`, in that order."""
    return read_by_year(spark, path, columns).select(*columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_partitions(spark: SparkSession, path: str) -> dict:
    """Map of partition value to the set of data file names under it."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    out: dict = {}
    if not fs.exists(root):
        return out
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and "=" in name:
            files = {f.getPath().getName() for f in fs.listStatus(st.getPath())
                     if f.getPath().getName().endswith(".parquet")}
            out[name.split("=", 1)[1]] = files
    return out

