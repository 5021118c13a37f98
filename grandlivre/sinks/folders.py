"""A minimal Hadoop FileSystem wrapper for sinks, covering any file system Spark can write to."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory with entries addressed by relative path. Never deletes or overwrites entries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def names_in(self, subfolder: str) -> list[str]:
        """The names in a subfolder; none if it does not exist."""
        statuses = (
            self._files.listStatus(self._entry(subfolder))
            if self.has(subfolder)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def read(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._entry(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def create(self, name: str, text: str = "") -> None:
        """Write a small file that does not exist yet."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    def _entry(self, name: str) -> object:
        return self._jvm.org.apache.hadoop.fs.Path(self / name)
