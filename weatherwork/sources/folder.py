"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._files.isFile(self._hadoop_path(self.path))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            s.getPath().getName() for s in self._files.listStatus(self._entry(name))
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path_of(new_name))
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
