"""Spark catalog table for cleaned bars, bucketed by symbol."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketbars.schemas import BAR_KEY
from marketbars.session import get_shuffle_partitions


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the Spark catalog along with its bucketing metadata."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table."""
        return spark.table(self.name)

    def replace(self, bars_df: DataFrame, folder: str) -> DataFrame:
        """Write bars to a new subdirectory, one sorted file per bucket, and swap in the new table.

        The bucket count equals the shuffle partition count. Existing data files are not deleted.
        """
        spark = bars_df.sparkSession
        catalog = spark.catalog
        num_buckets = get_shuffle_partitions(spark)
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"Replacing {self.name}, which is not external, would delete its data"
            )
        staging_table = f"{self.name}_{uuid4().hex}"
        writer = bars_df.repartition(num_buckets, "symbol").write.bucketBy(
            num_buckets, "symbol"
        )
        writer.sortBy(*BAR_KEY).saveAsTable(
            staging_table, format="parquet", path=f"{folder}/{staging_table}"
        )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self.name])
        spark.sql(
            "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
            [staging_table, self.name],
        )
        return self.read(spark)
