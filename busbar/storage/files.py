"""File and directory utilities for any file system that Spark reads from."""

from pyspark.sql import SparkSession

# Parquet codec for readings and derived tables. Snappy produces much larger files for this data.
COMPRESSION = "zstd"


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing `root`. Table data is only read and written through Spark."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, directory: str, prefix: str) -> list[str]:
        """List direct children starting with `prefix`, sorted and without it. Empty if the directory is missing."""
        entries = self._system.globStatus(self._path(f"{directory}/{prefix}*")) or []
        return sorted(
            entry.getPath().getName().removeprefix(prefix) for entry in entries
        )

    def below(
        self, directory: str, prefix: str = "", only_empty: bool = False
    ) -> list[str]:
        """Recursively list the relative paths of files whose names start with `prefix`, skipping hidden entries."""
        paths = []
        for entry in self._system.listStatus(self._path(directory)):
            if only_empty and entry.getLen() and entry.isFile():
                continue
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                paths += [
                    f"{name}/{file}"
                    for file in self.below(f"{directory}/{name}", prefix, only_empty)
                ]
            elif name.startswith(prefix):
                paths.append(name)
        return paths

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path)).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory in a single operation."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def remove_staging(self, path: str) -> None:
        """Recursively delete a uniquely named staging directory that the caller just created."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a uniquely named temporary directory that the caller just created for deletion on JVM exit."""
        self._system.deleteOnExit(self._path(path))


class Bookmark:
    """A short string persisted between job runs as the name of an empty file, so an update is a single rename."""

    _PREFIX = "at-"

    def __init__(self, fs: HadoopFileSystem, directory: str) -> None:
        self._files = fs
        self._folder = directory

    def get(self) -> str | None:
        """Return the value, or None if it was never set or has been cleared."""
        return next(iter(self._files.names(self._folder, self._PREFIX)), None) or None

    def set(self, value: str | None) -> None:
        """Set the value, or clear it if `value` is None or empty."""
        path_prefix = f"{self._folder}/{self._PREFIX}"
        value = value or ""
        current = self._files.names(self._folder, self._PREFIX)
        if not current:
            self._files.touch(path_prefix + value)
        elif current[0] != value:
            self._files.rename(path_prefix + current[0], path_prefix + value)

    def setdefault(self, default: str) -> str:
        """Return the current value, initializing it to `default` if unset."""
        if self.get() is None:
            self.set(default)
        return self.get()
