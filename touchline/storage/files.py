"""Basic file operations for any file system that Spark can access."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, as accepted by Spark readers and writers."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid a Py4J round trip per entry.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        if not len(paths):
            return []
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or folder."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, destination: "Location") -> None:
        """Rename to `destination`, which must not exist."""
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self.file_system.rename(self.hadoop_path, destination.hadoop_path):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def write_once(self, write_fn: Callable[[str], object]) -> None:
        """Call `write_fn` on a staging path, then rename it to this path. No-op if this exists."""
        if not self.exists():
            staging = self._draft()
            write_fn(staging.path)
            staging.move_to(self)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        staging = self._draft()
        stream = self.file_system.create(staging.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self)

    def _draft(self) -> "Location":
        return Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
