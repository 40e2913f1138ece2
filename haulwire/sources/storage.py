"""Shared storage utilities for small text files, temporary folders and intermediate tables."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"

_scope_cleanup: ContextVar[ExitStack | None] = ContextVar("scope_cleanup", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the entry is a file. The entry must exist."""
        return self._files.getFileStatus(self._at(name)).isFile()

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI, as Spark reports it in file metadata."""
        return self._files.makeQualified(self._at("")).toUri().toString()

    def names(self, name: str = "") -> list[str]:
        """List the entries directly under ``name``, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def read_hint(self, name: str) -> str:
        """Like :meth:`read_text`, but return an empty string if the file is missing or is being rewritten."""
        try:
            return self.read_text(name) if self.exists(name) else ""
        except Py4JJavaError:
            return ""

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._at(name), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_schema(self) -> StructType:
        """Read the schema from the folder's sidecar file."""
        return StructType.fromJson(json.loads(self.read_text(SCHEMA_FILE)))

    def write_schema(self, schema: StructType) -> None:
        """Write the schema to a sidecar file, named so that Spark's readers skip it."""
        self.write_text(SCHEMA_FILE, schema.json())

    def publish(self, staging_name: str, name: str) -> None:
        """Publish a completed staging folder with a single rename. Never overwrites an existing entry."""
        if self.exists(name) or not self._files.rename(
            self._at(staging_name), self._at(name)
        ):
            raise FileExistsError(
                f"could not publish {self / name}; is another writer using this folder?"
            )


class _TempFolder(Folder):
    """A temporary folder created by this application, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(
            spark, f"{get_shared_root(spark)}/haulwire-{label}-{uuid.uuid4().hex}"
        )
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._at(""))
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._at(""))
        self._files.delete(self._at(""), True)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulwire-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a folder on shared storage that is deleted when the enclosing :func:`work_scope` or application exits."""
    folder = _TempFolder(spark, label)
    if cleanup := _scope_cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def work_scope() -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so that long-running jobs do not accumulate them.

    DataFrames built inside the block must not be used after it exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope_cleanup.reset, _scope_cleanup.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed once and survives executor loss."""
    return _write_and_read_back(
        df, f"{create_temp_folder(df.sparkSession, 'stage')}/rows"
    )


class MaterializedTable:
    """An intermediate table that outlives any :func:`work_scope`, until it is replaced or the application ends."""

    def __init__(self) -> None:
        self._folder: _TempFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but delete the previous result first, so ``df`` must not depend on it."""
        if self._folder:
            self._folder.remove()
        self._folder = _TempFolder(df.sparkSession, "kept")
        return _write_and_read_back(df, self._folder / "rows")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
