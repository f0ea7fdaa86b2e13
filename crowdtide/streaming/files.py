"""Incrementally update readings as snapshot files arrive.

Pending files are tracked in a ledger rather than by stream offsets, because a file source emits each file only once
and files that the model fails on must be retried. Reading, scoring and reporting reuse the batch job's code.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.models.text import Scorer
from crowdtide.sources import folders, ledger, readings
from crowdtide.sources.snapshots import BATCH_ROOT, filter_dated_files
from crowdtide.streaming.runner import LiveTable, start


class SnapshotIngestor:
    """Scores each dated batch file once, writing ``results``, ``quarantine`` and ``ledger`` under ``folder``.

    Progress is tracked per file, so a late-arriving file for an already processed date is still scored.
    """

    def __init__(self, spark: SparkSession, scorer: Scorer, folder: str):
        self.spark = spark
        self.scorer = scorer
        self.folder = folder
        self.ledger = ledger.FileLedger(spark, folder)
        self.results = readings.results_table(spark, folder)

    def follow_folder(
        self,
        input_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> LiveTable:
        """Poll a directory tree, listing it in Spark tasks on every trigger. Modified files are rescored.

        Spark's file source would skip empty and hidden files, assign a large file to a single task, and keep all
        paths in memory. A rate stream is used purely as a timer instead, so it needs no persistent checkpoint.
        """

        def poll(_: DataFrame, __: int) -> None:
            with runtime.scratch_tables(self.spark) as save:
                manifest = filter_dated_files(
                    folders.build_manifest(self.spark, input_dir, [BATCH_ROOT], save)
                )
                version = F.bit_xor(F.xxhash64("size", "modified")).alias("version")
                candidates = manifest.groupBy("file_path", "snap_date").agg(version)
                self._work_off(
                    candidates,
                    lambda pending: folders.read_manifest_files(
                        _filter_due_files(manifest, pending), input_dir
                    ),
                    files_per_batch,
                )

        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return LiveTable(
            start(rate_stream, poll, runtime.output_folder(self.spark, None), interval),
            self.results.read,
        )

    def follow_table(
        self,
        file_stream: DataFrame,
        load_all_files: Callable[[], DataFrame],
        interval: str | None = None,
    ) -> LiveTable:
        """Ingest a stream of ``file_path`` and ``file_text``, reading files to retry from ``load_all_files``.

        Unfinished files are retried at startup, and periodically while new files arrive.
        """
        last_retry_time = -float("inf")

        def retry_unfinished() -> None:
            nonlocal last_retry_time
            if time.monotonic() - last_retry_time >= ledger.RETRY_SECONDS:
                last_retry_time = time.monotonic()
                self._work_off(
                    self.ledger.unfinished(),
                    lambda pending: _filter_due_files(load_all_files(), pending),
                )

        def process_batch(batch: DataFrame, _: int) -> None:
            retry_unfinished()
            with runtime.cached(batch):
                candidates = filter_dated_files(batch).select(
                    "file_path", "snap_date", F.lit(None).cast("long").alias("version")
                )
                self._work_off(
                    candidates, lambda pending: _filter_due_files(batch, pending)
                )

        retry_unfinished()
        return LiveTable(
            start(
                file_stream, process_batch, f"{self.results.path}/checkpoint", interval
            ),
            self.results.read,
        )

    def _work_off(
        self,
        candidates: DataFrame,
        read_files: Callable[[DataFrame], DataFrame],
        batch_size: int | None = None,
    ) -> None:
        """Score the pending files in ``candidates``, in separately committed batches of about ``batch_size``."""
        with runtime.cached(self.ledger.due(candidates)) as pending:
            num_files, attempts = pending.agg(F.count("*"), F.max("attempts")).first()
            num_batches = -(-num_files // (batch_size or num_files or 1))
            for batch_index in range(num_batches):
                batch = pending.filter(
                    F.pmod(F.xxhash64("file_path"), num_batches) == batch_index
                )
                self.ledger.mark_seen(batch)
                with runtime.scratch_scope(self.spark), readings.score_files(
                    read_files(batch), self.scorer
                ) as scored:
                    scored.save(self.results, self.folder, repeated=attempts > 1)
                    self.ledger.settle(batch, scored.problems())


def _filter_due_files(files: DataFrame, pending: DataFrame) -> DataFrame:
    return files.join(pending.select("file_path"), "file_path", "left_semi")
