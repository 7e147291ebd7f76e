"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Root scratch folder of each running application, keyed by application ID.
_app_folders: dict[str, str] = {}


def build_session(
    app_name: str = "calibrant", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.compress": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (config or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary folder only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="calibrant-"))
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files, which are kept until :func:`release_scratch` or application exit."""
    candidate_folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    app_folder = _app_folders.setdefault(
        spark.sparkContext.applicationId, candidate_folder
    )
    if app_folder == candidate_folder:
        _register_exit_cleanup(spark, app_folder)
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch files. DataFrames that still depend on them become unreadable."""
    if folder := _app_folders.pop(spark.sparkContext.applicationId, None):
        file_system, hadoop_path = locate(spark, folder)
        file_system.delete(hadoop_path, True)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _register_exit_cleanup(spark: SparkSession, new_folder: str) -> str:
    file_system, hadoop_path = locate(spark, new_folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return new_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: slower to write, but supports column and partition pruning."""
    path = new_scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=partition_by or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(rows.columns) if partition_by else materialized_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of coefficients) via Arrow, so reading it needs no Python worker."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
