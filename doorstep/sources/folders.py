"""File and folder utilities built on the Hadoop FileSystem API."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of entries in ``folder`` named ``<prefix><number>``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(
            f"Could not rename {source} to {target}; is another job writing there?"
        )


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted on exit."""
    path = f"{parent.rstrip('/')}/doorstep-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by :func:`make_temp_folder`. This is a no-op for other paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def write_json_atomic(spark: SparkSession, path: str, note: object) -> None:
    """Atomically write a small value to a new JSON file."""
    staging_path = f"{path}_draft_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(note).encode()))
    rename(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json_atomic`, or return None if the file is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
