"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns. See each stage's operator for how it handles
null and empty text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.llm import jobs
from crowdtide.llm.decontamination import decontaminate
from crowdtide.llm.frames import temp_column_name
from crowdtide.llm.minhash import MinHash
from crowdtide.llm.mixing import resample
from crowdtide.llm.near_duplicates import drop_near_duplicates
from crowdtide.llm.quality_classifier import score_quality, train_quality_model
from crowdtide.llm.tables import load_table

# Minimum fraction of the total word count that language balancing aims to retain.
MIN_RETENTION_RATIO = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all documents if there are no labels."""
    model = train_quality_model(
        docs, load_table(spark, sf_dir, "labels"), metadata=["n_chars"]
    )
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col=score_col)
        .filter(F.col(score_col) >= jobs.QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle overlap) and any with no words."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def balance_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    min_kept_share: float = MIN_RETENTION_RATIO,
    output_dir: str | None = None,
) -> DataFrame:
    """Downsample high-resource languages, without replacement, to rebalance the corpus.

    A language stays below its target share if it is too small to reach it with ``min_kept_share`` of all words kept.
    """
    options = {
        "max_rate": 1.0,
        "min_kept_share": min_kept_share,
        "output_dir": output_dir,
    }
    return resample(docs, jobs.plan_domain_mixture(spark, sf_dir, docs=docs, **options))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards, then read them back and return each document's location and checksum."""
    return jobs.tokenize_documents(spark, sf_dir, docs=docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", balance_languages),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    min_kept_share: float = MIN_RETENTION_RATIO,
) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output_dir`` and reading it back.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir`` and also holds the language target report.
    """
    run_dir = runtime.output_folder(spark, output_dir, *(name for name, _ in STAGES))
    stage_options = {
        "mixing": {"min_kept_share": min_kept_share, "output_dir": run_dir}
    }
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir, **stage_options.get(name, {})).write.parquet(
            f"{run_dir}/{name}"
        )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
