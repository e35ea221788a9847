"""Directory access and Parquet streaming on any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_OWNER_MARKER_PREFIX = "_owner."
_BATCH_BYTES_PER_CORE = 128 << 20


class Folder:
    """A directory accessed through the session's Hadoop FileSystem. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    def names(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._path_type(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def exists(self, name: str = ".") -> bool:
        """Check whether this directory, or the given path under it, exists."""
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path_type(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path_type(self._path, f"{name}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"Another writer has made {self._path}/{name}")

    def claim(self, owner: str) -> None:
        """Write an ownership marker, raising if the directory already has a different owner."""
        for marker in self.names(f"{_OWNER_MARKER_PREFIX}*"):
            current_owner = marker.removeprefix(_OWNER_MARKER_PREFIX)
            if current_owner != owner:
                raise ValueError(
                    f"{self._path} holds the state of {current_owner}, not of {owner}"
                )
        self._files.createNewFile(
            self._path_type(self._path, _OWNER_MARKER_PREFIX + owner)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive.

    By default, a backlog is processed in micro-batches of roughly one split per core.
    """
    # Without recursiveFileLookup, the file stream source rejects a single-file path.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    return reader.parquet(path)
