"""Hash bucketing of stored tables by series, so updates touch only the affected buckets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.session import STORE_BUCKETS_KEY
from chequered.sources import folders

BUCKET_COL = "bucket"


@dataclass(frozen=True)
class BucketLayout:
    """Bucket layout of the table in `folder`. The bucket count is fixed at the first write."""

    spark: SparkSession
    folder: str
    key: str = "series_id"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column derived from a hash of the key."""
        key_hash = F.xxhash64(F.col(self.key).cast("string"))
        return df.withColumn(
            BUCKET_COL, F.pmod(key_hash, F.lit(self._count())).cast("int")
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in self.assign(df).select(BUCKET_COL).distinct().collect()
        ]

    def record(self) -> None:
        """Persist the bucket count. Call this before writing any data."""
        folders.write_marker(
            self.spark, f"{self.folder}/_layout/buckets={self._count()}"
        )

    def _count(self) -> int:
        counts = folders.list_int_partition_values(
            self.spark, f"{self.folder}/_layout", "buckets"
        )
        return counts[0] if counts else int(self.spark.conf.get(STORE_BUCKETS_KEY, "4"))
