"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import ExitStack, closing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def location(self) -> str:
        """Return the normalized, fully qualified path, suitable for comparing folders."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def relative_to(self, root: Folder) -> str:
        """Return the path relative to an ancestor folder."""
        if not self.path.startswith(f"{root.path}/"):
            raise ValueError(f"{self.path} does not lie below {root.path}")
        return self.path.removeprefix(f"{root.path}/")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def values(self, key: str) -> list[str]:
        """Return the values of entries named `key=value`."""
        prefix = f"{key}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths of entries matching a glob pattern relative to this folder."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a relative glob pattern, keyed by full path."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._glob(pattern)
        }

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern relative to this folder."""
        return len(self._glob(pattern))

    def total_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def mark(self, name: str, content: bytes = b"") -> None:
        """Create a marker file."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path, True)) as stream:
            stream.write(content)

    def is_marked(self, name: str) -> bool:
        return (self / name).exists()

    def write_text(self, name: str, text: str) -> None:
        self.mark(name, text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        (self / temp_name).move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Move this file or folder to `target`, which must not already exist."""
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make(self, scope: ExitStack) -> None:
        """Create the folder, which must not already exist, and delete it when the scope exits."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        scope.callback(fs.delete, path, True)

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def new_temporary_child(self, scope: ExitStack | None = None) -> Folder:
        """Create a uniquely named subfolder that is deleted when the scope or the application exits."""
        child = self / f"tallyshelf-{uuid.uuid4().hex}"
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        if scope is not None:
            scope.callback(fs.cancelDeleteOnExit, path)
            scope.callback(fs.delete, path, True)
        return child

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the folder with `df` as Parquet and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path)
        return self.read(df.schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as Parquet, returning an empty DataFrame if nothing has been written yet."""
        return self.spark.read.schema(schema).parquet(
            *([self.path] if self.exists() else [])
        )

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
