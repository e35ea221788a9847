"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketbars.session import resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so the writer must check buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Scratch:
    """Temporary directory for one run's tables, deleted on context exit or at session end."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_dir(spark, None)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet, clean up its shuffle files, and read it back."""
        path = f"{self._folder}/{uuid4().hex}"
        with _temporary_conf(self._spark, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` until the session ends, so that lazily evaluated results can read it."""
    return Scratch(df.sparkSession).store(df)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
