"""Reading the stored tables with their fixed schemas, and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tokenledger.schemas import CHAIN_EVENTS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema; nothing is inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh temporary folder, set as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tokenledger-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder for one run."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """Table ``name`` read as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, name)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole_folder = files.getFileStatus(hpath).isDirectory()
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("pathGlobFilter", "*.parquet" if whole_folder else f"{name}.parquet")
        .option("maxFilesPerTrigger", max_files)
        .parquet(path if whole_folder else data_dir)
    )


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """What identifies the stream that a checkpoint folder belongs to."""
    return spark.read.text(f"{checkpoint}/metadata").first()[0]


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored event log at ``path`` with its fixed schema; absent, it is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHAIN_EVENTS)
    return spark.read.schema(CHAIN_EVENTS).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, read back.

    Used where a plan reads the same shuffled intermediate in several branches: the branches
    then read the written result instead of each recomputing the scan and the shuffles.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_root(spark), "lineage"))
    return df.checkpoint(eager=True)
