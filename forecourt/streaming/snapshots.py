"""Versioned tables for micro-batch merges.

A small table (daily totals) is rewritten per micro-batch as a new version folder
``<base>/v<epoch>``; readers use the newest complete version. A batch re-run after
a failure rebuilds the same version from the version before it, so re-delivery
never double-applies and a half-written version is never read (Spark writes
``_SUCCESS`` last).

A large merged table (completions, quiz attempts) is split into buckets by its
key. A micro-batch writes the buckets that it touches only, and then a new version
of the small index that names each bucket's folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def versions(spark: SparkSession, base: str) -> list[int]:
    """Committed version numbers under ``base`` (ascending)."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v{version:012d}"


def read_latest(
    spark: SparkSession, base: str, schema, before: int | None = None
) -> DataFrame:
    """Newest committed version (strictly before ``before`` if given)."""
    found = [v for v in versions(spark, base) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, found[-1]))


def write_version(df: DataFrame, base: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(base, version))


class MergedTable:
    """A bucketed table that micro-batches are merged into.

    ``merge`` reduces the union of stored and new rows to those that stay; it may
    compare rows with equal ``keys`` only. More ``buckets`` make each batch
    rewrite less of a large table, at the price of more files; the number must
    not change during a table's life.
    """

    _INDEX = "bucket int, version bigint"

    def __init__(
        self, spark: SparkSession, base: str, schema, keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame], buckets: int = 16,
    ):
        self.spark, self.base, self.schema, self.merge = spark, base.rstrip("/"), schema, merge
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        self.written: set[int] = set()

    def _index(self, before: int | None = None) -> dict[int, int]:
        """Version of each bucket, one small row each."""
        rows = read_latest(self.spark, f"{self.base}/index", self._INDEX, before)
        return {r["bucket"]: r["version"] for r in rows.collect()}

    def _read(self, folders: dict[int, int]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{version_path(self.base + '/data', v)}/bucket={b}" for b, v in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The table after the newest complete batch."""
        return self._read(self._index())

    def apply(self, rows: DataFrame, epoch: int) -> None:
        """Merge the rows of a micro-batch; running one again changes nothing."""
        rows = rows.persist()
        touched = {r[0] for r in rows.select(self.bucket).distinct().collect()}
        index = self._index(before=epoch)
        stored = self._read({b: v for b, v in index.items() if b in touched})
        merged = self.merge(stored.unionByName(rows)).withColumn("bucket", self.bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            version_path(f"{self.base}/data", epoch)
        )
        rows.unpersist()
        new = index | dict.fromkeys(touched, epoch)
        write_version(self.spark.createDataFrame(list(new.items()), self._INDEX).coalesce(1), f"{self.base}/index", epoch)
        self._forget(epoch, set(index.values()) | set(new.values()))

    def _forget(self, epoch: int, used: set[int]) -> None:
        """Remove what earlier batches of this run wrote and nobody reads any more.

        The versions of the index before this batch stay readable, for readers
        that have just begun and for a repeated batch.
        """
        for version in self.written - used:
            fs, path = _fs(self.spark, version_path(f"{self.base}/data", version))
            fs.delete(path, True)
        self.written = (self.written & used) | {epoch}
