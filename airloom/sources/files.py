"""Small-file operations on any file system Spark is configured for."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file scans report it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def remove_at_exit(self, temp_folder: str) -> None:
        """Mark a folder created by this run for deletion when the JVM exits."""
        self._system.deleteOnExit(self._path(temp_folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to_new(self, source: str, target: str) -> None:
        """Rename `source` to `target` without overwriting an existing target."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"could not move {source} to {target}")
            )


def require_path(spark: SparkSession, path: str | None, description: str) -> str:
    """Check that a required input exists and return its fully qualified path."""
    if not path:
        raise ValueError(f"no {description} was given")
    filesystem = HadoopFileSystem(spark, path)
    if not filesystem.exists(path):
        raise FileNotFoundError(f"the {description} {path} does not exist")
    return filesystem.qualified(path)
