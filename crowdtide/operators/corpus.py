"""Build a cleaned, deduplicated corpus of post texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.functions.text import (
    TITLE_MARKER,
    clean_text,
    concat_text,
    has_min_words,
    is_deleted,
    strip,
)
from crowdtide.operators.tables import compute_once

MIN_CORPUS_WORDS = 6


def drop_deleted(posts: DataFrame, column: str = "text") -> DataFrame:
    """Drop posts whose text is empty or marked as deleted or removed."""
    return posts.filter((F.col(column) != "") & ~is_deleted(F.col(column)))


def filter_min_length(
    posts: DataFrame, column: str, words: int = 0, chars: int = 0
) -> DataFrame:
    """Keep posts whose text has at least ``words`` words and, after stripping, at least ``chars`` characters."""
    if words:
        posts = posts.filter(has_min_words(F.col(column), words))
    return posts.filter(F.length(strip(F.col(column))) >= chars) if chars else posts


def dedupe_text(
    posts: DataFrame, column: str = "clean_text", order_by: str = "row_id"
) -> DataFrame:
    """Deduplicate by text with map-side aggregation, keeping the first post by the unique ``order_by`` column."""
    first_values = [
        F.min_by(name, order_by).alias(name) for name in posts.columns if name != column
    ]
    # Spark uses a sort-based aggregate here. Grouping by a hash first avoids most comparisons of long strings.
    return (
        posts.groupBy(F.xxhash64(column), column)
        .agg(*first_values)
        .select(*posts.columns)
    )


def clean_corpus(posts: DataFrame, min_words: int = MIN_CORPUS_WORDS) -> DataFrame:
    """Return one row per distinct ``clean_text`` (title and body), excluding deleted and very short posts."""
    with_text = compute_once(
        posts, text=concat_text(F.col("title"), F.col("selftext"), TITLE_MARKER)
    )
    cleaned = compute_once(
        drop_deleted(with_text), clean_text=clean_text(F.col("text"))
    )
    filtered = filter_min_length(cleaned, "clean_text", words=min_words)
    return dedupe_text(filtered.select("row_id", "subreddit", "clean_text"))
