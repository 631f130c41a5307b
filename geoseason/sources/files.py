"""Small-file I/O on any file system available through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared storage, with the file system operations that DataFrame I/O lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file. If the path is a directory, fail and leave it intact."""
        self.write_pieces([text])

    def write_pieces(self, chunks: Iterable[str]) -> None:
        """Like `write_text`, but write the text from an iterable of chunks."""
        stream = self._fs.create(self._path, True)
        try:
            for chunk in chunks:
                stream.write(bytearray(chunk.encode()))
        finally:
            stream.close()

    def move_onto(self, target: "SharedPath") -> None:
        """Rename this file to `target` on the same file system, overwriting any existing file."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path, target._path, options)


class TemporaryFolder(SharedPath):
    """A new, uniquely named directory that is deleted by `discard` or on application exit.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/geoseason-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
