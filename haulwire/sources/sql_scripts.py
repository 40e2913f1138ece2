"""Load SQL scripts from files or a table and run them by key."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from haulwire.sources.storage import Folder

# Semicolons inside comments or quoted text do not terminate a statement.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""


def split_statements(script: str) -> list[str]:
    """Split a script into statements, skipping fragments that contain only comments."""
    fragments = re.findall(
        rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, re.DOTALL
    )
    return [
        sql.strip()
        for sql in fragments
        if re.sub(_COMMENT_PATTERN, "", sql, flags=re.DOTALL).strip()
    ]


class ScriptStore(ABC):
    """Base class for stores that look up Spark SQL scripts by key."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def fetch(self, key: str) -> str:
        """Return the script text, or raise ``KeyError`` if the key is not found."""

    def run(
        self,
        key: str,
        tables: Mapping[str, DataFrame],
        params: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Run a script's statements in order and return the result of the last one.

        ``tables`` are registered as temporary views, and ``params`` are bound to the script's ``:name`` markers.
        """
        statements = split_statements(self.fetch(key))
        if not statements:
            raise ValueError(f"the script {key!r} holds no statement")
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        results = [
            self.spark.sql(statement, dict(params or {})) for statement in statements
        ]
        return results[-1]


class ScriptFolder(ScriptStore):
    """A folder of UTF-8 Spark SQL scripts on any file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.folder = Folder(spark, path)

    def fetch(self, key: str) -> str:
        """Return the script text, rejecting keys that attempt path traversal."""
        if ".." in PurePosixPath(key).parts or not self.folder.exists(key):
            raise KeyError(f"no script {key!r} in {self.folder.path}")
        return self.folder.read_text(key)


class ScriptTable(ScriptStore):
    """A table of scripts, with one ``script_text`` per unique ``script_key``."""

    def __init__(self, scripts: DataFrame) -> None:
        super().__init__(scripts.sparkSession)
        self.scripts = scripts

    def fetch(self, key: str) -> str:
        """Return the script text. Keys must match exactly, so a stale copy with a similar key is never run."""
        row = (
            self.scripts.where(self.scripts["script_key"] == key)
            .select("script_text")
            .first()
        )
        if row is None:
            raise KeyError(f"no script {key!r} in the table")
        return row.script_text
