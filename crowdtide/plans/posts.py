"""Jobs that prepare, filter and profile the loaded posts. None of them requires a text model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions import text
from crowdtide.functions.times import COLLECTOR_ZONE, date_from_filename
from crowdtide.operators import corpus, lemmas, posts, profiling, signals
from crowdtide.operators.tables import row_counts
from crowdtide.runtime import materialize, output_folder
from crowdtide.sources import sinks
from crowdtide.sources.tables import load_posts, load_table

PROFILE_DIMENSIONS = ("subreddit", "source_path", "is_comment", "flair", "post_date")


def compose_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each post's ``full_text`` from its title, its body or both, and compute the word count."""
    full_text_df = posts.with_full_text(load_posts(spark, data_dir))
    return full_text_df.select(
        "row_id", "full_text", text.word_count(F.col("full_text")).alias("word_count")
    )


def relevance_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posts that contain a crypto or finance term, no spam terms and at least five words."""
    return posts.with_basic_relevance(load_posts(spark, data_dir)).select(
        "row_id", "has_topic", "has_spam", "is_relevant"
    )


def relevance_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post's relevance based on named entities, financial terms and price figures."""
    return posts.with_advanced_relevance(load_posts(spark, data_dir)).select(
        "row_id", "relevance_score", "is_relevant"
    )


def relevance_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to posts about trading a coin, to avoid running inference on irrelevant posts."""
    return posts.filter_trading_posts(load_posts(spark, data_dir)).select(
        "row_id", "subreddit", "trading_text"
    )


def relevance_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that pass each successive relevance filter, per subreddit."""
    return posts.relevance_funnel(load_posts(spark, data_dir))


def route_coin_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route posts from the general market subreddit to the coins they mention."""
    routed_df = posts.route_coin_mentions(
        posts.with_full_text(load_table(spark, data_dir, "snapshot_posts"))
    )
    return routed_df.select("row_id", "subreddit", "score")


def keyword_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trading keywords in each post and derive a rule-based signal from the counts."""
    lowercase_df = load_posts(spark, data_dir).select(
        "row_id", F.lower(posts.model_text()).alias("lowered")
    )
    return signals.with_rule_votes(lowercase_df, "lowered").drop("lowered")


def preprocess_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    method: str = "advanced",
) -> DataFrame:
    """Filter to relevant posts, prefix each with its coin, and route general market posts to the coins they mention.

    ``method`` selects the 'advanced' or 'basic' filter. Writes ``preprocessed`` and reports input and output row counts.
    """
    output_path = output_folder(spark, output_dir, "preprocessed", "reports")
    relevant_df = posts.preprocess_posts(load_posts(spark, data_dir), method)
    relevant_df = relevant_df.select(
        "row_id", "subreddit", "post_date", "full_text", "score"
    )
    sinks.write_table(relevant_df, f"{output_path}/preprocessed", "parquet")
    saved_df = sinks.read_dataset(
        spark, f"{output_path}/preprocessed", relevant_df.schema, "parquet"
    )

    counts_df = row_counts(
        {"read": load_table(spark, data_dir, "snapshot_posts"), "kept": saved_df}
    )
    sinks.write_reports(
        output_path,
        {"rows": counts_df, "by_subreddit": saved_df.groupBy("subreddit").count()},
    )
    return saved_df


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, words-only corpus, excluding deleted and very short posts."""
    return corpus.clean_corpus(load_posts(spark, data_dir))


def content_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_words: Sequence[str] = lexicon.STOP_WORDS,
) -> DataFrame:
    """Tokenize each post in the cleaned corpus, removing stop words and single-character tokens."""
    tokens = text.content_tokens(F.col("clean_text"), stop_words)
    return clean_corpus(spark, data_dir).select("row_id", tokens.alias("tokens"))


def lemmatize_corpus(
    spark: SparkSession, data_dir: str, *, dictionary: str | None = None
) -> DataFrame:
    """Lemmatize the content tokens of each post in the cleaned corpus.

    ``dictionary`` is the path to a Parquet table with ``word`` and ``lemma`` columns. If omitted, lemmas are inferred
    from suffix rules checked against the corpus. This heuristic misses irregular forms and can turn "movies" into "movy".
    """
    tokens_df = materialize(content_tokens(spark, data_dir))
    dictionary_df = (
        lemmas.normalize_lemma_dictionary(spark.read.parquet(dictionary))
        if dictionary
        else lemmas.learn_lemmas(tokens_df)
    )
    return lemmas.lemmatize_with_dictionary(tokens_df, dictionary_df)


def split_posts_by_subreddit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    names: Sequence[str] = posts.MAIN_SUBREDDITS,
) -> DataFrame:
    """Write one CSV partition per main subreddit and one for the rest, then read them back and return an inventory."""
    output_path = output_folder(spark, output_dir, "posts")
    posts_path = f"{output_path}/posts"
    posts_df = posts.with_dataset(load_posts(spark, data_dir), names)
    sinks.write_table(posts_df, posts_path, by=["dataset"], gather=False)
    return profiling.dataset_inventory(
        sinks.read_dataset(spark, posts_path, posts_df.schema), ["dataset", "subreddit"]
    )


def snapshot_times(
    spark: SparkSession, data_dir: str, *, zone: str = COLLECTOR_ZONE
) -> DataFrame:
    """Parse each snapshot's date, time and hour from its file name, interpreted as local time in ``zone``."""
    return profiling.snapshot_times(load_table(spark, data_dir, "snapshot_posts"), zone)


def list_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct subreddit names in the loaded posts (case-sensitive)."""
    return profiling.distinct_values(
        load_table(spark, data_dir, "snapshot_posts"), "subreddit"
    )


def post_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked post counts by subreddit, source path, post type, flair and date."""
    posts_df = load_table(spark, data_dir, "snapshot_posts").withColumn(
        "post_date", date_from_filename(F.col("file_name"))
    )
    return profiling.value_distribution(posts_df, PROFILE_DIMENSIONS)


def describe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for post scores and word counts."""
    return profiling.describe_posts(load_posts(spark, data_dir))


def approx_post_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score and word count quartiles by subreddit, using constant memory per subreddit."""
    posts_df = load_posts(spark, data_dir).withColumn("subreddit", F.lower("subreddit"))
    return profiling.approx_quartiles(posts_df, ["subreddit"])


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct post count per subreddit and day across overlapping snapshots."""
    dated_posts_df = posts.filter_dated_posts(
        load_table(spark, data_dir, "snapshot_posts")
    )
    return profiling.approx_distinct_posts(dated_posts_df, ["subreddit", "post_date"])
