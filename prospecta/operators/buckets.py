"""A keyed table of which a load rewrites only the parts that change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators.loading import assert_key, materialise

BUCKET = "bucket"


class BucketedTable:
    """A Parquet table partitioned by a hash of its key.

    :meth:`merge` writes only the buckets of rows that are new or differ, by
    Spark's dynamic partition overwrite. A merge that stops half way leaves each
    bucket whole, in its old or its new state, and merging the same rows
    again completes it. Choose ``buckets`` so that one fits a task
    comfortably, and keep the number for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _marker(self):
        """File that marks the first merge as complete; Spark leaves none after a
        dynamic overwrite."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_COMPLETE")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        files, path = self._marker()
        return files.exists(path)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> None:
        (rows.withColumn(BUCKET, self._bucket()).repartition(BUCKET)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET)

    def merge(self, rows: DataFrame, compared: list[str]) -> int:
        """Insert rows with a new key and replace those that differ in ``compared``
        (NULL equals NULL); other stored rows stay as they are. Returns how many
        buckets were written. A NULL or repeated key is refused."""
        assert_key(rows, self.key, "merged rows")
        if not self.exists():
            self._write(rows)
            files, path = self._marker()
            files.createNewFile(path)
            return self.buckets
        stored = self.spark.read.parquet(self.path)
        numbered = rows.withColumn(BUCKET, self._bucket())
        touched = [r[0] for r in numbered.select(BUCKET).distinct().collect()]  # at most one number a bucket
        old = stored.where(F.col(BUCKET).isin(touched)).select(self.key, F.struct(*compared).alias("_old"))
        same = F.col("_old").isNotNull() & F.struct(*compared).eqNullSafe(F.col("_old"))
        changed = materialise(numbered.join(old, self.key, "left").where(~same).drop("_old"), self.spark, "changed_rows")
        touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]
        if touched:
            kept = stored.where(F.col(BUCKET).isin(touched)).join(changed, self.key, "left_anti")
            # Written aside first, since these buckets are read and replaced.
            self._write(materialise(kept.unionByName(changed), self.spark, "changed_buckets"))
        return len(touched)
