"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on HDFS, an object store or, in local mode, the local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def qualified(self) -> "SharedPath":
        """Return this path as a fully qualified URI."""
        fs, path = self._locate()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> set[str]:
        """Return the names of the entries in this directory."""
        fs, path = self._locate()
        return {status.getPath().getName() for status in fs.listStatus(path)}

    def partitions(self, columns: Sequence[str]) -> set[tuple[int, ...]]:
        """Return the integer partition values of the nested ``COLUMN=VALUE`` subdirectories."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        partition_glob = "".join(f"/{column}=*" for column in columns)
        fs, pattern = SharedPath(self.spark, escaped_path + partition_glob)._locate()
        # Fetch the paths as one string to avoid a Py4J round trip per directory.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(pattern)
        )
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        matches = re.finditer(partition_glob.replace("*", r"(-?\d+)") + "[,}]", listing)
        return {tuple(map(int, match.groups())) for match in matches}

    def make_folder(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        fs, path = self._locate()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        fs, path = self._locate()
        if not fs.rename(path, target._locate()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def _locate(self) -> tuple[JavaObject, JavaObject]:
        path = self._class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)
