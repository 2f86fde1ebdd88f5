"""Minimal file system helpers that use the Hadoop FileSystem API to support any URI."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    modified_ms: int
    size: int


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def qualified(self) -> "Folder":
        """Return this folder with its scheme and absolute path."""
        fs, path = self.hadoop()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def files(self) -> Iterator[FileInfo]:
        """List files recursively, skipping hidden paths and in-progress copies as Spark does."""
        fs, root = self.hadoop()
        pending = [root]
        while pending:
            for entry in fs.listStatus(pending.pop()):
                hadoop_path = entry.getPath()
                path = hadoop_path.toString()
                if path.rpartition("/")[2].startswith((".", "_")) or path.endswith(
                    "._COPYING_"
                ):
                    continue
                if entry.isDirectory():
                    pending.append(hadoop_path)
                else:
                    yield FileInfo(path, entry.getModificationTime(), entry.getLen())

    def make(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder if it does not already exist."""
        fs, path = (self / name).hadoop()
        fs.createNewFile(path)
