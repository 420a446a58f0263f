"""Directory listings and small text file I/O on any file system Spark is configured to access."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._resolve(name))

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._resolve("")).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._resolve(""))

    def first_file(self) -> str:
        """Return the name of the first non-hidden file found recursively, or an empty string."""
        files = self._files.listFiles(self._resolve(""), True)
        while files.hasNext():
            if not (name := files.next().getPath().getName()).startswith((".", "_")):
                return name
        return ""

    def entries(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subfolder, or an empty list if it is missing."""
        if not self.contains(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def matching_folders(self) -> list[str]:
        """Expand this path as a glob pattern and return the full paths of matching folders."""
        matches = self._files.globStatus(self._resolve(""))
        if matches is None:
            raise FileNotFoundError(f"{self.path} does not exist")
        return [
            status.getPath().toString() for status in matches if status.isDirectory()
        ]

    def subfolders(self) -> list[str]:
        """Return the full paths of the immediate non-hidden subfolders."""
        statuses = self._files.listStatus(self._resolve(""))
        paths = (status.getPath() for status in statuses if status.isDirectory())
        return [
            path.toString()
            for path in paths
            if not path.getName().startswith((".", "_"))
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        with closing(self._files.create(self._resolve(name), False)) as stream:
            stream.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._resolve(name))

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(""), target
        ):
            raise OSError(f"could not move {self.path} to {path}")

    def make_folder(self, name: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(name))

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A temporary folder under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.make_folder("")
        self._files.deleteOnExit(self._resolve(""))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._resolve(""), True)
        self._files.cancelDeleteOnExit(self._resolve(""))
