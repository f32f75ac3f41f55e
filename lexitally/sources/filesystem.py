"""File operations for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Listing(NamedTuple):
    """Fully qualified file and directory paths."""

    files: list[str]
    folders: list[str]


class Location:
    """A literal local or remote path. ``str()`` returns the fully qualified form for Spark writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = self._hadoop_class("Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    @property
    def absolute_path(self) -> str:
        """The path without its URI scheme and authority."""
        return self._path.toUri().getPath()

    @property
    def pattern(self) -> str:
        """An escaped glob that matches only this path, for use with Spark readers."""
        return escape_glob(str(self))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        files, folders = self.listing() if self.exists() else ([], [])
        return sorted(path.rpartition("/")[2] for path in files + folders)

    def listing(self) -> Listing:
        """List this directory non-recursively, fetching results as two strings to avoid per-entry Py4J calls."""
        statuses = self._system.listStatus(self._path)
        listing = Listing([], [])
        for path, is_folder in zip(
            self._ask(statuses, "getPath"),
            self._ask(statuses, "isDirectory"),
            strict=True,
        ):
            (listing.folders if is_folder == "true" else listing.files).append(path)
        return listing

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._system.create(self._path, False).close()

    def move_onto(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting any existing file."""
        target.parent.make_folder()
        if not target.exists() and self._system.rename(self._path, target._path):
            return
        rename_enum = self._hadoop_class("Options").Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._path.toUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def _ask(self, array: JavaObject, method: str) -> list[str]:
        """Invoke ``method`` on each element of a Java array and return the results as strings."""
        iterators, transformers, strings = (
            getattr(self.spark._jvm, f"org.apache.commons.{name}")
            for name in (
                "collections4.IteratorUtils",
                "collections4.TransformerUtils",
                "lang3.StringUtils",
            )
        )
        results = iterators.transformedIterator(
            iterators.getIterator(array), transformers.invokerTransformer(method)
        )
        return list(filter(None, strings.join(results, "\0").split("\0")))

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class OwnedFolder(Location):
    """A uniquely named directory created by this run. This is the only location type that supports deletion."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a temporary directory under ``parent``, hidden from readers, for staging files until they are complete."""
    folder = OwnedFolder(parent, "_staging")
    try:
        yield folder
    finally:
        folder.remove()


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if Location(spark, path).exists():
        raise FileExistsError(f"output path already exists: {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
