"""Persistent cache of model scores, so each distinct text is scored once across overlapping snapshots and runs.

Each combination of model, version and labels has its own table, bucketed by text digest. A run partitions its distinct
texts to match those buckets, so cached data is never shuffled and inference runs on all buckets in parallel.
"""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from crowdtide import runtime, schemas
from crowdtide.models.text import CachedScorer
from crowdtide.operators.skew import salted_join
from crowdtide.sources import filesystem
from crowdtide.sources.buckets import BucketedTable

_DIGEST_TYPE = BinaryType()
_SCORE_SCHEMA = schemas.build_schema(
    {
        "digest": _DIGEST_TYPE,
        "input_text": schemas.STRING,
        "logits": ArrayType(schemas.DOUBLE),
    }
)
_USAGE_SCHEMA = schemas.build_schema(
    {"block": schemas.LONG, "row_id": schemas.LONG, "digests": ArrayType(_DIGEST_TYPE)}
)
# Legacy usage tables identify posts by a hash. Their rows are still counted, but no new ones are added.
_HASHED_USAGE_SCHEMA = schemas.build_schema(
    {"post": _DIGEST_TYPE, "digests": ArrayType(_DIGEST_TYPE)}
)

# Posts with identical texts share a block, so their repeated digests compress well. This applies only to IDs that
# differ in at most this many low-order bits, so posts with a very common text are still spread across buckets.
_BLOCK_OFFSET_BITS = 21
_NUM_BLOCKS = 2**16

# Stored bytes of posts per bucket in a new table, chosen so that a task can sort its bucket in memory.
BYTES_PER_BUCKET = 16 * 1024 * 1024
_MAX_BUCKETS = 10_000

# Bytes a task buffers before running a partial aggregation.
_PARTIAL_COUNT_BYTES = 64 * 1024 * 1024


class ScoringResults(NamedTuple):
    """The ``result`` for each distinct text ``digest`` in a run, with counts of reused, scored and failed texts."""

    rows: DataFrame
    reused: int
    scored: int
    failed: int

    def failures(self) -> DataFrame:
        """Return each ``input_text`` that failed scoring, with its ``error``."""
        return self.rows.select("input_text", "result.error").dropna(subset="error")


class ScoreTable:
    """Cached logits for one scorer and list of labels. ``buckets`` applies only when the table is created."""

    def __init__(
        self,
        spark: SparkSession,
        scorer: CachedScorer,
        labels: Sequence[str],
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = f"{scorer.folder}/text_scores/{scorer.key(labels)}"
        self._scores = BucketedTable.open(
            spark, f"{self._path}/scores", _SCORE_SCHEMA, "digest", buckets=buckets
        )
        if not filesystem.exists(spark, metadata_path := f"{self._path}/model.json"):
            filesystem.create_text(
                spark,
                metadata_path,
                json.dumps({"model": scorer.model, "labels": list(labels)}),
            )

    def read(self) -> DataFrame:
        """Return the ``digest``, ``input_text`` and ``logits`` of every scored text.

        Rows are deduplicated by digest, because a stream and a batch job may both append a text after a cache miss.
        """
        return self._scores.read().dropDuplicates(["digest"])

    def answer(
        self,
        df: DataFrame,
        texts: Sequence[Column],
        score_fn: Callable[[Column], Column],
    ) -> ScoringResults:
        """Return a result per distinct text, scoring only cache misses with ``score_fn`` and caching their logits.

        Texts are matched exactly and in full, and nulls are skipped. Failures are returned but not cached, so the next
        run retries them. Results are materialized before they are read, so inference is never repeated.
        """
        texts_df = _count_within_partitions(
            df.select(F.explode(F.array(*texts)).alias("input_text")).dropna()
        ).drop("count")
        # Digests do not compress, so recompute them instead of shuffling or saving them alongside the text.
        digest = _digest(F.col("input_text"))
        distinct_df = (
            texts_df.repartition(self._scores.buckets, digest)
            .withColumn("digest", digest)
            .distinct()
        )
        joined_df = distinct_df.join(self.read().drop("input_text"), "digest", "left")
        uncached_text = F.when(F.col("logits").isNull(), F.col("input_text"))
        cached_result = F.struct("logits", F.lit(None).cast("string").alias("error"))
        results_df = joined_df.withColumns(
            {
                "input_text": uncached_text,
                "result": F.coalesce(score_fn(uncached_text), cached_result),
            }
        )

        is_new = F.col("input_text").isNotNull()
        has_error = F.col("result.error").isNotNull()
        observation = Observation()
        outcomes = {
            "reused": ~is_new,
            "scored": is_new & ~has_error,
            "failed": has_error,
        }
        counts = [
            F.count_if(condition).alias(name) for name, condition in outcomes.items()
        ]
        results_df = results_df.drop("logits").withColumn(
            "digest", F.when(~is_new, F.col("digest"))
        )
        results_df = runtime.saved(
            results_df.observe(observation, *counts), compression="zstd"
        )
        results_df = results_df.withColumn("digest", F.coalesce("digest", digest))
        if observation.get["scored"]:
            scored_df = results_df.filter(outcomes["scored"]).select(
                "digest", "input_text", "result.logits"
            )
            self._scores.append(scored_df, gather=False)
        return ScoringResults(results_df, **observation.get)

    def look_up(
        self,
        df: DataFrame,
        texts: Mapping[str, Column],
        score_fn: Callable[[Column], Column],
    ) -> DataFrame:
        """Add a result column for each name in ``texts``. Skewed join keys are salted by the first column of ``df``."""
        results_df = self.answer(df, list(texts.values()), score_fn).rows.select(
            "digest", "result"
        )
        join_keys = {name: f"{name}_digest" for name in texts}
        keyed_df = joined_df = df.withColumns(
            {join_keys[name]: _digest(text) for name, text in texts.items()}
        )
        for name, key in join_keys.items():
            joined_df = salted_join(
                joined_df,
                results_df.toDF(key, name),
                key,
                df.columns[0],
                keyed_df,
                "left",
            )
        return joined_df.select(*df.columns, *texts)

    def record_uses(self, posts_df: DataFrame, texts: Sequence[Column]) -> None:
        """Record each post's model input texts. Redelivered posts are deduplicated by ``row_id`` and text digests."""
        digests_df = posts_df.select(
            "row_id", F.array(*map(_digest, texts)).alias("digests")
        )
        if legacy_table := self._hashed_uses():
            keyed_df = digests_df.withColumn(
                "post", _digest(F.to_json(F.struct("row_id", "digests")))
            )
            digests_df = keyed_df.join(legacy_table.read(), "post", "left_anti")
        block = F.pmod(
            F.xxhash64(
                "digests",
                F.shiftright(F.col("row_id").cast("long"), _BLOCK_OFFSET_BITS),
            ),
            _NUM_BLOCKS,
        )
        usage_table = self._uses()
        sorted_df = (
            digests_df.withColumn("block", block)
            .select(*_USAGE_SCHEMA.names)
            .sortWithinPartitions("block")
        )
        # The observed count stops the optimizer from removing the sort, which is only there for shuffle compression.
        incoming_df = usage_table.aligned(sorted_df.observe("delivered", F.count("*")))
        # Unlike a join on more columns than the bucket key, an aggregation runs on each bucket without a shuffle.
        combined_df = incoming_df.withColumn("is_new", F.lit(True)).union(
            usage_table.read().withColumn("is_new", F.lit(False))
        )
        usage_table.append(
            combined_df.groupBy(*_USAGE_SCHEMA.names)
            .agg(F.min("is_new").alias("is_new"))
            .filter("is_new")
        )

    def use_counts(self) -> DataFrame:
        """Count the occurrences of each ``digest`` among the inputs of recorded posts, as ``input_count``."""
        usage_df = self._uses().read().select("digests")
        if legacy_table := self._hashed_uses():
            usage_df = usage_df.union(legacy_table.read().select("digests"))
        counts_df = self._scores.aligned(
            _count_within_partitions(
                usage_df.select(F.explode("digests").alias("digest"))
            )
        )
        return counts_df.groupBy("digest").agg(F.sum("count").alias("input_count"))

    def _uses(self) -> BucketedTable:
        path = f"{self._path}/posts"
        sort_cols = ["row_id", "digests"]
        return BucketedTable.open(
            self._spark, path, _USAGE_SCHEMA, "block", sort_cols, self._scores.buckets
        )

    def _hashed_uses(self) -> BucketedTable | None:
        return BucketedTable.find(
            self._spark, f"{self._path}/uses", _HASHED_USAGE_SCHEMA
        )


def estimate_bucket_count(posts_df: DataFrame) -> int:
    """Estimate a score table's bucket count from the size of ``posts_df``, with at least one bucket per core."""
    num_buckets = min(
        math.ceil(runtime.estimate_size_bytes(posts_df) / BYTES_PER_BUCKET),
        _MAX_BUCKETS,
    )
    return max(num_buckets, posts_df.sparkSession.sparkContext.defaultParallelism)


def copy_scores(
    spark: SparkSession,
    source: str,
    folder: str,
    models: Sequence[str] = (),
    buckets: int | None = None,
) -> Iterator[tuple[str, BucketedTable]]:
    """Copy score tables from ``source`` to ``folder`` with one file per bucket, optionally filtered to ``models``.

    Yields each model's name and its new table. Tables without a ``model.json`` hold no scores and are skipped.
    """
    for key in filesystem.list_names(spark, f"{source}/text_scores"):
        src_path, dst_path = (f"{root}/text_scores/{key}" for root in (source, folder))
        if not filesystem.exists(spark, f"{src_path}/model.json"):
            continue
        metadata_json = filesystem.read_text(spark, f"{src_path}/model.json")
        model = json.loads(metadata_json)["model"]
        if models and model not in models:
            continue
        scores = BucketedTable.find(spark, f"{src_path}/scores", _SCORE_SCHEMA).copy_to(
            f"{dst_path}/scores", buckets
        )
        for name, schema in (("posts", _USAGE_SCHEMA), ("uses", _HASHED_USAGE_SCHEMA)):
            if usage_table := BucketedTable.find(spark, f"{src_path}/{name}", schema):
                usage_table.copy_to(f"{dst_path}/{name}", buckets)
        filesystem.create_text(spark, f"{dst_path}/model.json", metadata_json)
        yield model, scores


def _count_within_partitions(df: DataFrame) -> DataFrame:
    """Compute a partial ``count`` per value of a single column within each partition. A value may span several rows.

    This is only the map-side aggregation, so the caller controls the shuffle for the final aggregation.
    """
    [(name, dtype)] = df.dtypes

    def merge_counts(tables: Sequence[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(name, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({name: sums[name], "count": sums["count_sum"]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                pa.table({name: batch[name], "count": pa.repeat(1, len(batch))})
            )
            if sum(table.nbytes for table in buffer) > _PARTIAL_COUNT_BYTES:
                buffer = [merge_counts(buffer)]
                if buffer[0].nbytes > _PARTIAL_COUNT_BYTES * 2 / 3:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return df.mapInArrow(count_partition, f"{name} {dtype}, count long")


def _digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text. Null maps to an empty sentinel, so joins can salt it like any hot key."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
