"""Atomic, idempotent writes that make interrupted jobs safe to rerun.

Each output is written to a hidden staging path and renamed on completion. Like streaming checkpoints,
this requires a file system with atomic renames. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from calibrant.session import locate


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's committed (non-hidden) entries, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for entry in entries
        if not (name := entry.getPath().getName()).startswith(("_", "."))
    )


def write_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> bool:
    """Atomically create ``path`` using ``write``, unless it already exists. Return whether this call wrote it."""
    file_system, target_path = locate(spark, path)
    if file_system.exists(target_path):
        return False
    staging_path = target_path.getParent().suffix(
        f"/.draft-{target_path.getName()}-{uuid.uuid4().hex}"
    )
    write(staging_path.toString())
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise OSError(f"Could not publish {path}; is another run writing to it?")
    return True


def materialize_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, building and writing it first if it does not exist."""
    reader = spark.read

    def write(staging_path: str) -> None:
        df = build()
        df.write.parquet(staging_path)
        reader.schema(df.schema)

    write_if_absent(spark, path, write)
    return reader.parquet(path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(content), "ascii"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def materialize_json(spark: SparkSession, path: str, build: Callable[[], Any]) -> Any:
    """Read the JSON document at ``path``, building and writing it first if it does not exist."""
    write_if_absent(
        spark, path, lambda staging_path: write_json(spark, staging_path, build())
    )
    return read_json(spark, path)


def register_run_settings(
    spark: SparkSession, folder: str, settings: dict[str, Any]
) -> None:
    """Save the run's settings in ``folder``, raising ``ValueError`` if it is resumed with different settings."""
    saved_settings = materialize_json(
        spark, f"{folder}/settings.json", lambda: settings
    )
    if saved_settings != json.loads(json.dumps(settings)):
        raise ValueError(
            f"{folder} holds a run with other settings ({saved_settings}); choose a new output folder."
        )
