"""Bucketed Parquet tables that avoid reshuffling stored data on the bucket key."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdtide.sources import filesystem

# Stores the bucket spec for any session, with or without a metastore. Spark's readers skip underscore-prefixed files.
_LAYOUT_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned on ``key`` into ``buckets``, with each file sorted by the key and then by ``order``.

    Joins, aggregations and windows on the key need no shuffle of the table. Writes are append-only and add new files
    to the affected buckets. The directory is also readable as plain Parquet. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    order: Sequence[str]
    buckets: int

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "BucketedTable | None":
        """Return the table at ``path``, or None if it does not exist or is not bucketed."""
        if not filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}"):
            return None
        return cls(
            spark,
            path,
            schema,
            **json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}")),
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        order: Sequence[str] = (),
        buckets: int | None = None,
    ) -> "BucketedTable":
        """Open the table at ``path`` with its original bucket spec, or create it (one bucket per core by default)."""
        if existing_table := cls.find(spark, path, schema):
            return existing_table
        if any(not name.startswith(".") for name in filesystem.list_names(spark, path)):
            raise FileExistsError(
                f"{path} already exists and has no buckets; choose another output folder."
            )
        bucket_spec = {
            "key": key,
            "order": list(order),
            "buckets": buckets or spark.sparkContext.defaultParallelism,
        }
        filesystem.create_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(bucket_spec))
        return cls(spark, path, schema, **bucket_spec)

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.spark.catalog.refreshTable(self._name)
        return self.spark.table(self._name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` on the bucket key to match this table's bucketing."""
        return df.repartition(self.buckets, self.key)

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append rows, writing one new file per affected bucket.

        Pass ``gather=False`` to skip the shuffle if each bucket's rows are already in a single partition.
        """
        df = df.select(*self.schema.names)
        (self.aligned(df) if gather else df).write.insertInto(self._name)

    def copy_to(self, path: str, buckets: int | None = None) -> "BucketedTable":
        """Compact into a new table with one file per bucket, deduplicated on the key and sort columns.

        A shuffle is needed only if the number of ``buckets`` changes.
        """
        if filesystem.exists(self.spark, path):
            raise FileExistsError(
                f"{path} already exists; choose another output folder."
            )
        target_table = BucketedTable.open(
            self.spark, path, self.schema, self.key, self.order, buckets or self.buckets
        )
        target_table.append(self.read().dropDuplicates([self.key, *self.order]))
        return target_table

    @cached_property
    def _name(self) -> str:
        """Register an external table and return its name, since Spark reads bucket metadata only from the catalog."""
        location = (
            filesystem.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        ddl = f"""({self.schema.toDDL()}) USING parquet OPTIONS (compression 'zstd') CLUSTERED BY ({self.key})
            SORTED BY ({", ".join([self.key, *self.order])}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        table_name = f"crowdtide_{hashlib.sha256(ddl.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {ddl}")
        return table_name
