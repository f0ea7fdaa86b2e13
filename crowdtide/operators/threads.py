"""Transform fetched forum listings into post rows and snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.functions.times import COLLECTOR_ZONE, snapshot_file_name, snapshot_stamp
from crowdtide.operators.skew import filter_by_keys, salted_join
from crowdtide.operators.tables import latest_by, top_per_group
from crowdtide.runtime import materialize

# The number of threads in a subreddit's listing.
LISTING_SIZE = 100


def deduplicate_submissions(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each submission."""
    return latest_by(fetches, ["submission_id"])


def newest_submissions(submissions: DataFrame, limit: int = LISTING_SIZE) -> DataFrame:
    """Return each subreddit's newest submissions with their ``listing_rank``, breaking ties by descending ID."""
    return top_per_group(
        submissions,
        ["subreddit"],
        [F.desc("created_ts"), F.desc("submission_id")],
        limit,
        "listing_rank",
    )


def flatten_threads(
    submissions: DataFrame, comment_fetches: DataFrame, also_inherit: Sequence[str] = ()
) -> DataFrame:
    """Return one post per submission with a non-empty body and one per top-level comment, using its latest fetch.

    Comments inherit subreddit, title and flair from their parent submission. Orphaned comments and
    "More comments" stubs are dropped.
    """
    inherited_columns = ["submission_id", "subreddit", "title", "flair", *also_inherit]
    submission_posts = submissions.filter(F.col("selftext") != "").select(
        F.lit(False).alias("is_comment"),
        F.col("submission_id").alias("source_id"),
        *inherited_columns,
        "selftext",
        "score"
    )
    comments = (
        latest_by(comment_fetches, ["comment_id"])
        .filter(F.col("is_top_level") & ~F.col("is_stub"))
        .select(
            F.col("comment_id").alias("source_id"),
            "submission_id",
            F.col("body").alias("selftext"),
            "score",
        )
    )
    comment_posts = salted_join(
        comments,
        submissions.select(*inherited_columns),
        "submission_id",
        "source_id",
        comment_fetches,
    )
    return submission_posts.unionByName(
        comment_posts.withColumn("is_comment", F.lit(True))
    )


def build_snapshots(
    submissions: DataFrame,
    comment_fetches: DataFrame,
    limit: int = LISTING_SIZE,
    zone: str = COLLECTOR_ZONE,
) -> DataFrame:
    """Return posts from each subreddit's newest threads, with its latest fetch time encoded in ``file_name``."""
    file_names = submissions.groupBy("subreddit").agg(
        snapshot_file_name(
            F.col("subreddit"), snapshot_stamp(F.max("fetched_at"), zone)
        ).alias("file_name")
    )
    listings = materialize(
        newest_submissions(submissions, limit).join(file_names, "subreddit")
    )
    # Filter by ID first so that bodies are shuffled only for comments fetched at least once under a listed thread.
    comment_keys = filter_by_keys(
        comment_fetches.select("comment_id", "submission_id"),
        listings.select("submission_id"),
    )
    matched_fetches = materialize(
        filter_by_keys(comment_fetches, comment_keys.select("comment_id"))
    )
    return flatten_threads(listings, matched_fetches, also_inherit=["file_name"])
