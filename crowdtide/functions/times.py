"""Snapshot dates and times, which are only recorded in file names. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collectors use Singapore time for file name timestamps.
COLLECTOR_ZONE = "UTC+08:00"

SNAPSHOT_FOLDER = "reddit_data"
SNAPSHOT_PREFIX = "reddit_data_"
UNKNOWN_TIME = "Unknown"

# Group 1 captures the first YYYY-MM-DD. It is empty for year 0000, which Spark accepts but is not a calendar year.
_FIRST_DATE_PATTERN = r"0000-\d\d-\d\d|(\d{4}-\d\d-\d\d)"


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string. Return null for other formats and invalid dates such as 30 February."""
    return F.regexp_extract(text, rf"^(?:{_FIRST_DATE_PATTERN})\z", 1).try_cast("date")


def date_from_filename(name: Column) -> Column:
    """Extract the first YYYY-MM-DD date from a file name, returning null if it is missing or invalid."""
    return F.regexp_extract(name, _FIRST_DATE_PATTERN, 1).try_cast("date")


def time_from_filename(name: Column) -> Column:
    """Extract HHMM from the first ``_HHMM.csv`` in a file name, defaulting to 'Unknown'."""
    digits = F.regexp_extract(name, r"_(\d{4})\.csv", 1)
    return F.when(digits != "", digits).otherwise(UNKNOWN_TIME)


def parse_hhmm(time: Column) -> Column:
    """Parse an HHMM time, with or without leading zeros, as an integer. Return null unless it is below 2400."""
    hhmm = F.when(time.rlike(r"^\d{1,4}\z"), time).try_cast("int")
    return F.when(hhmm < 2400, hhmm)


def hour_from_hhmm(time: Column) -> Column:
    """Extract the hour from an HHMM time: 0 for '5' and '45', 9 for '929', null for 'Unknown'."""
    return F.floor(parse_hhmm(time) / 100).cast("int")


def pad_hhmm(time: Column) -> Column:
    """Zero-pad an HHMM time to four digits, leaving other strings unchanged."""
    return F.when(time.rlike(r"^\d{1,3}\z"), F.lpad(time, 4, "0")).otherwise(time)


def to_utc(local_time: Column, zone: str) -> Column:
    """Convert to UTC, interpreting the UTC wall-clock value of ``local_time`` as a time in ``zone``."""
    return local_time if zone == "UTC" else F.to_utc_timestamp(local_time, zone)


def hour_timestamp(date: Column, hour: Column | int, zone: str = "UTC") -> Column:
    """Build a timestamp from a local date and hour in ``zone``."""
    return to_utc(
        F.timestamp_seconds((F.unix_date(date).cast("long") * 24 + hour) * 3600), zone
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def format_wall_time(instant: Column, zone: str, pattern: str) -> Column:
    """Format a timestamp as local time in ``zone`` using a Spark datetime pattern."""
    local_micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    local_time = F.timestamp_add(
        "MICROSECOND", local_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    # ``date_format`` would convert through the session time zone, where this local time may not exist.
    return F.to_csv(F.struct(local_time), {"timestampNTZFormat": pattern})


def snapshot_stamp(instant: Column, zone: str = COLLECTOR_ZONE) -> Column:
    """Format a timestamp as the ``YYYY-MM-DD_HHMM`` identifier of a collection run."""
    return format_wall_time(instant, zone, "yyyy-MM-dd_HHmm")


def snapshot_file_name(subreddit: Column, run_timestamp: Column) -> Column:
    """Build the snapshot file name for a subreddit and collection run."""
    return F.concat(
        F.lit(SNAPSHOT_PREFIX), subreddit, F.lit("_"), run_timestamp, F.lit(".csv")
    )
