"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. No method deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path = self._root.toString()

    def _resolve(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    @property
    def depth(self) -> int:
        """The number of segments in the folder's path."""
        return self._root.depth()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._fs.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._resolve(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry, creating parent folders; raise `FileExistsError` if the target exists."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")
