"""Write shard files directly from tasks and commit them using temporary names and a manifest.

A file is renamed only once it is complete, and its final name includes a content digest. Writes are
therefore idempotent: a retried or speculative task rewrites the same file without corrupting
others. A set of files is committed when its manifest is written, and readers open only listed files.
"""

import hashlib
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from marketbars.sources.tables import FolderTable

FILE_SCHEMA = "file string, bytes long, sha256 string"


class PendingFile:
    """A temporary file that is deleted if its `with` block exits without a commit."""

    def __init__(self, folder: str):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._path = f"{self._folder}/_{uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._path, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> "PendingFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._files.delete_file(self._path)

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self, stem: str, suffix: str) -> dict[str, list]:
        """Move the file to its final name and return its manifest entry."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{stem}-{digest[:16]}{suffix}"
        self._files.move(self._path, f"{self._folder}/{name}")
        return {"file": [name], "bytes": [self.size], "sha256": [digest]}


def resolve_folder_uri(spark: SparkSession, folder: str, create: bool = False) -> str:
    """Resolve the folder as Spark does and return a URI that tasks can open with PyArrow."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if create:
        fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def open_manifest_entry(folder: str, entry: dict) -> pa.NativeFile:
    """Open a manifest entry's file and validate its size against the manifest."""
    fs, path = FileSystem.from_uri(folder)
    stream = fs.open_input_file(f"{path}/{entry['file']}")
    if stream.size() != entry["bytes"]:
        raise ValueError(
            f"{entry['file']} does not have the size that its manifest lists"
        )
    return stream


def manifest_table(folder: str) -> FolderTable:
    """Return the folder's manifest table. Each write atomically replaces the whole file list."""
    return FolderTable(f"{folder.rstrip('/')}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, partitioned so that each task reads the files of one shard."""
    manifest_df = manifest_table(folder).read(spark)
    max_shard = manifest_df.agg({"shard": "max"}).first()[0] or 0
    return manifest_df.repartitionById(max_shard + 1, "shard")
