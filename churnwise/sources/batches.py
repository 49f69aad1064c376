"""Results of a stream, kept as one Parquet partition for each micro-batch.

A partition is named by its batch id and written once, so a batch that a restarted job repeats
changes nothing. Readers take the complete partitions and pick or add up the rows of each key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.cleaning import first_per_key
from churnwise.sources import storage


@dataclass(frozen=True)
class BatchTable:
    """A folder of batches, of which one row for each key is current.

    That is the row with the smallest values of ``order_by`` (nulls last), of equal ones the latest batch's.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...] = ()

    def batches(self) -> list[int]:
        """Ids of the completely written batches."""
        names = [name for name in storage.list_dirs(self.spark, self.path) if name.startswith("batch=")]
        return sorted(int(name[6:]) for name in names if storage.is_complete(self.spark, f"{self.path}/{name}"))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, unless it is there already."""
        target = f"{self.path}/batch={batch}"
        if not storage.is_complete(self.spark, target):
            rows.write.mode("overwrite").parquet(target)

    def all_rows(self) -> DataFrame | None:
        """The rows of all batches, with their ``batch``; None before the first one."""
        done = [f"{self.path}/batch={batch}" for batch in self.batches()]
        return self.spark.read.option("basePath", self.path).parquet(*done) if done else None

    def read(self) -> DataFrame | None:
        """The current row of each key."""
        rows = self.all_rows()
        if rows is None:
            return None
        newest_first = rows.withColumn("batch", -F.col("batch").cast("long"))
        return first_per_key(newest_first, list(self.keys), [*self.order_by, "batch"]).drop("batch")

    def compact(self, path: str) -> BatchTable:
        """Write the current rows as one batch of a new folder, where the job can go on after a restart."""
        table = BatchTable(self.spark, path, self.keys, self.order_by)
        table.add(self.read(), self.batches()[-1])
        return table
