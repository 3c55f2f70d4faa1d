"""Directory and small-file utilities for any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def join_path(base_dir: str, *parts: str) -> str:
    """Append path segments to ``base_dir``, which may be a path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob pattern."""
    escaped_dir = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", base_dir)
    file_system, path = _resolve_hadoop_path(spark, join_path(escaped_dir, pattern))
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def write_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, creating parent directories and overwriting any existing file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Local mode falls back to a temporary directory that is deleted on exit. A cluster must configure
    shared storage: a node-local directory is inaccessible to other nodes and is lost if its node fails.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="beatbook-")
        file_system, path = _resolve_hadoop_path(spark, checkpoint_dir)
        file_system.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory, deleted when its :func:`scratch_scope` or the application exits."""
    scratch_dir = join_path(get_checkpoint_dir(spark), f"beatbook-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    if (created_dirs := _scoped_folders.get()) is None:
        file_system.deleteOnExit(path)
    else:
        created_dirs.append((file_system, path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in this context so that long-running streams do not leak them."""
    created_dirs = []
    token = _scoped_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in created_dirs:
            file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
