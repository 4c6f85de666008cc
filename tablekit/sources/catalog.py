"""Locating input tables and scratch space.

Input tables are Parquet files named ``<name>.parquet`` under a base folder.
Jobs that must write (sinks, checkpoints, history tables) write under the
shared folder the session names in ``spark.checkpoint.dir``; every run takes a
new sub-folder, so runs never clash.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system the path names."""
    fs, at = _file_system(spark, path)
    return fs.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, at = _file_system(spark, path)
    return fs.getFileStatus(at).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, at = _file_system(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(at)] if fs.exists(at) else []


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    fs, at = _file_system(spark, path)
    fs.delete(at, True)


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name to read table ``name`` from as a stream, which reads folders only."""
    table = f"{base_dir.rstrip('/')}/{name}.parquet"
    return (table, None) if is_folder(spark, table) else (base_dir, f"{name}.parquet")


def parquet_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet files that lie or arrive in ``folder`` as a stream, with the schema of those there now."""
    batch_reader, reader = spark.read, spark.readStream
    if file_glob is not None:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(batch_reader.parquet(folder).schema).parquet(folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster this is a distributed file system path visible to every
    executor, read from the session (``spark.checkpoint.dir``). Only a
    local-mode session without the setting gets a new temporary folder, set
    as its checkpoint folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)  # so DataFrame.checkpoint() uses the same folder
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder visible to all "
        "executors before running jobs that write"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, with its lineage cut.

    Later stages read the saved rows, so a lost executor costs a re-read, not
    a recomputation of everything before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/tablekit/{label}-{uuid.uuid4().hex}"


def fresh_name(label: str) -> str:
    """A new catalog table name, so a run starts from a fresh catalog entry."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
