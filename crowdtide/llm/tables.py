"""Load corpus tables from a data directory. Each table is a Parquet file or directory named ``<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id`` and ``quality`` (0 or 1), for manually reviewed documents
- ``benchmark``: ``item_id``, ``text``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``captures``: ``url``, ``fetched_at``
- ``url_lists``: ``list_name``, ``verdict``, ``pattern``, ``action``, ``effective_at``
- ``pii_examples``: ``text`` and ``spans``, a list of ``kind``, ``start`` and ``end``
"""

from pyspark.sql import DataFrame, SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, including any that no job uses.

    Also limits Arrow batches sent to Python to 4 MB for the rest of the session, unless a limit is already set. Spark's
    default suits short rows; with full documents it would use hundreds of megabytes of off-heap memory per task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
