"""Directory access through the Hadoop FileSystem API, for local disk, HDFS or an object store."""

import json
import re
from datetime import UTC, datetime
from functools import cache, cached_property
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return (
        re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)
        if re.search(r"[][{}*?\\]", path)
        else path
    )


@cache
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


class Folder:
    """Lists a directory and reads and writes its small metadata files. Table data goes through Spark jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return self._relative(self._fs.listStatus(self._location), depth=1)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``data-1/*=*``."""
        statuses = self._fs.globStatus(
            Folder(self.spark, f"{escape_glob(self.path)}/{pattern}")._location
        )
        return (
            []
            if statuses is None
            else self._relative(statuses, depth=pattern.count("/") + 1)
        )

    def _relative(self, statuses, depth: int) -> list[str]:
        # Concatenate the paths in the JVM, so a long listing takes one Py4J call instead of several per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = [
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n") if path
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        return self._fs.makeQualified(self._location).toString()

    def modified_at(self) -> datetime:
        return datetime.fromtimestamp(
            self._fs.getFileStatus(self._location).getModificationTime() / 1000, UTC
        )

    def read_json(self, name: str) -> dict:
        stream = self._fs.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, document: dict) -> None:
        self.add_text(name, json.dumps(document, indent=1))

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = (self / f"_draft-{uuid4().hex}")._location
        target_path = (self / name)._location
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Cannot add {self.path}/{name}: is another job writing here?"
            )

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(child._location)
        self._fs.deleteOnExit(child._location)
        return child

    def _java(self, class_name: str):
        return _get_java_class(self.spark.sparkContext, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
