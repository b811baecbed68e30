"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A path resolved by its URI scheme, or against the session's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path exists or has any matches as a glob pattern."""
        return self.exists() or bool(self._system.globStatus(self._path))

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(str(self).rstrip("/") + "/")

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Rename the file to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot rename {self} to {target}")

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self}")

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted on application exit."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(f"Cannot create the new folder {self}")
        self.remove_at_exit()

    def remove(self) -> None:
        """Recursively delete the folder. Use only on folders that the caller created."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until application exit."""
        self._system.deleteOnExit(self._path)
