"""Column expressions that extract metadata from file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide.functions.times import SNAPSHOT_FOLDER, SNAPSHOT_PREFIX


def path_basename(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def path_dirname(path: Column) -> Column:
    """Return the parent directory without a trailing slash, or an empty string for a bare file name."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def subreddit_from_path(path: Column) -> Column:
    """Extract the subreddit from the lowercased directory name or, in the shared landing directory, the file name."""
    name = path_basename(path)
    parent = F.lower(path_basename(path_dirname(path)))
    subreddit = F.substring_index(F.replace(name, F.lit(SNAPSHOT_PREFIX)), "_", 1)
    return F.when(
        parent.isin(SNAPSHOT_FOLDER, ".", "") & name.contains(SNAPSHOT_PREFIX),
        subreddit,
    ).otherwise(parent)
