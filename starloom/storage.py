"""File and directory operations on the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

from starloom.errors import StorageError


class FileEntry(NamedTuple):
    """A file or directory returned by ``list_folder``."""

    name: str
    path: str
    is_folder: bool

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry."""
        return self.name.startswith((".", "_"))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file to ``path``, which must not exist yet, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_folder(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List the entries in ``directory`` non-recursively, sorted by name."""
    file_system, hadoop_path = _resolve(spark, directory)
    if not file_system.isDirectory(hadoop_path):
        raise StorageError(f"{directory} is not a folder")
    entries = [
        (status.getPath().getName(), status.isDirectory())
        for status in file_system.listStatus(hadoop_path)
    ]
    return [
        FileEntry(name, f"{directory.rstrip('/')}/{name}", is_dir)
        for name, is_dir in sorted(entries)
    ]


def has_part_files(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains ``part-*`` files from a distributed writer."""
    file_system, pattern = _resolve(spark, f"{literal_path(directory)}/part-*")
    return bool(file_system.globStatus(pattern))


def visible_path(spark: SparkSession, entry: FileEntry) -> str:
    """Return a path that lets Spark read ``entry`` even if it is hidden, without copying or renaming it.

    A hidden entry is mounted under a visible name using Hadoop ViewFs. The mount is only a configuration entry,
    which is sent to the executors with each scan.
    """
    if not entry.is_hidden:
        return entry.path
    file_system, hadoop_path = _resolve(spark, entry.path)
    target_uri = file_system.resolvePath(hadoop_path).toUri().toString()
    mount_table = f"view-{uuid.uuid5(uuid.NAMESPACE_URL, target_uri).hex}"
    link_name = f"view-of-{entry.name}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./{link_name}", target_uri
    )
    return f"viewfs://{mount_table}/{link_name}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise StorageError(f"cannot move {source} to {target}")
    # If a concurrent writer created the target after the check, Hadoop moves the source into it instead of failing.
    if exists(spark, f"{target}/{source_path.getName()}"):
        raise StorageError(f"{target} was created by another writer")


class TempFolder:
    """A uniquely named temporary directory that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
