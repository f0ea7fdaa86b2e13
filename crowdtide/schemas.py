"""Explicit schemas for the input tables and CSV files, and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_VALUES = ("close_price", "high_price", "low_price", "open_price", "volume")
BAR_HEADERS = ("Close", "High", "Low", "Open", "Volume")
LOG_RETURNS = ("log_close", "log_high", "log_low", "log_open", "log_volume")
CANDLE_SHAPE = ("body", "bar_range", "upper_wick", "lower_wick")

# Per-snapshot mean, vote-weighted mean and strongly positive fraction, each without and with the coin prefix.
SENTIMENT_INDICES = (
    "b_b1",
    "b_b1_prefix",
    "b_b2",
    "b_b2_prefix",
    "b_a4",
    "b_a4_prefix",
)

DAILY_FEATURES = LOG_RETURNS + CANDLE_SHAPE
HOURLY_FEATURES = LOG_RETURNS + SENTIMENT_INDICES

_POST_FIELDS = {
    "title": STRING,
    "selftext": STRING,
    "is_comment": BOOLEAN,
    "score": LONG,
    "flair": STRING,
}
_BAR_FIELDS = dict.fromkeys(BAR_VALUES, DOUBLE)
_INDEX_FIELDS = dict.fromkeys(SENTIMENT_INDICES, DOUBLE)

RAW_FILE = build_schema({"file_path": STRING, "file_text": STRING})

TABLE_SCHEMAS = {
    "snapshot_posts": build_schema(
        {
            "row_id": LONG,
            "subreddit": STRING,
            "source_path": STRING,
            "file_name": STRING,
            **_POST_FIELDS,
            "landed_at": TIMESTAMP,
        }
    ),
    "submissions": build_schema(
        {
            "submission_id": LONG,
            "subreddit": STRING,
            "created_ts": TIMESTAMP,
            "title": STRING,
            "selftext": STRING,
            "score": LONG,
            "flair": STRING,
            "fetched_at": TIMESTAMP,
        }
    ),
    "thread_comments": build_schema(
        {
            "comment_id": LONG,
            "submission_id": LONG,
            "is_top_level": BOOLEAN,
            "is_stub": BOOLEAN,
            "body": STRING,
            "score": LONG,
            "fetched_at": TIMESTAMP,
        }
    ),
    "hourly_bars": build_schema(
        {"symbol": STRING, "ts": TIMESTAMP, **_BAR_FIELDS, "fetched_at": TIMESTAMP}
    ),
    "daily_bars": build_schema(
        {
            "symbol": STRING,
            "bar_date": DATE,
            **_BAR_FIELDS,
            "train_label": INT,
            "fetched_at": TIMESTAMP,
        }
    ),
    "live_quotes": build_schema(
        {"symbol": STRING, "quoted_at": TIMESTAMP, "price": DOUBLE}
    ),
    "sentiment_history": build_schema(
        {
            "symbol": STRING,
            "snap_date": DATE,
            "snap_time": STRING,
            "file_name": STRING,
            **_INDEX_FIELDS,
        }
    ),
    "forecast_log": build_schema(
        {
            "strategy": STRING,
            "symbol": STRING,
            "bar_date": DATE,
            "split_name": STRING,
            "probs": ArrayType(DOUBLE),
        }
    ),
    "model_weights": build_schema(
        {
            "model_name": STRING,
            "class_label": STRING,
            "feature": STRING,
            "weight": DOUBLE,
        }
    ),
    "snapshot_files": RAW_FILE,
    "market_files": RAW_FILE,
}

SNAPSHOT_CSV = build_schema(_POST_FIELDS)
PRICE_CSV = build_schema(
    {"Date": TIMESTAMP, "Datetime": TIMESTAMP, **dict.fromkeys(BAR_HEADERS, DOUBLE)}
)
LABELLED_PRICE_CSV = StructType([*PRICE_CSV, StructField("Train_label", DOUBLE)])
PERFORMANCE_CSV = build_schema(
    {"date": DATE, "performance by day": STRING, "performance": STRING}
)
SENTIMENT_CSV = build_schema(
    {"date": DATE, "time": STRING, "file": STRING, **_INDEX_FIELDS}
)
SIGNAL_CSV = build_schema(
    {
        "date": DATE,
        "daily_signal": STRING,
        "signal_strength": DOUBLE,
        "buy_ratio": DOUBLE,
        "sell_ratio": DOUBLE,
        "hold_ratio": DOUBLE,
        "total_posts": LONG,
        "avg_confidence": DOUBLE,
        "total_score": LONG,
        "model_used": STRING,
    }
)
