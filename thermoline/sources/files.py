"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_source_fingerprint(df: DataFrame) -> str:
    """Hash the path, size and modification time of the input files of `df`. Return a random value if it has none."""
    if not (paths := list(map(unquote, df.inputFiles()))):
        return uuid4().hex
    files = df.sparkSession.read.format("binaryFile").load(paths)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`."""
    split_paths = (unquote(path).rpartition("/") for path in df.inputFiles())
    return sum(
        Folder(df.sparkSession, folder).size(name) for folder, _, name in split_paths
    )


class Folder:
    """A folder on cluster storage. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        matches = (
            status.getPath().toString()
            for status in self._files.globStatus(self._to_path(self / pattern))
        )
        return [
            "/".join(path.split("/")[-len(pattern.split("/")) :]) for path in matches
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._to_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a new file atomically by writing to `temp_name` and renaming it to `name`."""
        temp_path = self._to_path(self / temp_name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self / name)
        ):
            raise FileExistsError(self / name)


class TemporaryFolder(Folder):
    """A new folder owned by this process and therefore safe to delete. It is deleted on exit if not removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own = self._to_path(self.path)
        if self._files.exists(self._own):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def remove(self) -> None:
        self._files.delete(self._own, True)
        self._files.cancelDeleteOnExit(self._own)
