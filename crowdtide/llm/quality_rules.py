"""Rule-based quality filtering using basic text statistics and bands of acceptable compression ratios.

The compression ratio of prose falls in a narrow range that depends on its length. Text that compresses much better is
repetitive, and text that compresses much worse is noise, such as encoded or encrypted data. The range varies by corpus
and script, so it is fitted to the input documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtide import runtime
from crowdtide.llm.frames import with_text_columns
from crowdtide.llm.words import WHITESPACE, Words, count_bytes, mix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Tuples of (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size over raw size.
# Limits between two lengths are interpolated.
Limits = Sequence[tuple[int, float, float]]

# Prior limits for scripts with few texts. These bands are wide enough for one to three bytes per character.
PROSE_LIMITS = (
    (16, 0.80, np.inf),
    (32, 0.65, np.inf),
    (64, 0.50, 1.25),
    (256, 0.35, 1.00),
    (1024, 0.25, 0.76),
    (4096, 0.19, 0.68),
    (16384, 0.15, 0.63),
    (65536, 0.12, 0.60),
)

# Texts are bucketed by length, with two buckets per doubling. A bucket's weight grows linearly up to this many texts.
FULL_BUCKET_TEXTS = 20

# Scales the median-to-quartile distance to get a fitted limit: three standard deviations for a normal distribution.
IQR_MULTIPLIER = 4.5

# Minimum margins below and above the median, as fractions of it. Names, numbers and keys raise the ratio of good prose.
MIN_MARGINS = 0.07, 0.25

# Each length uses the median of the nearest buckets up to this total weight, so that a single bucket full of
# near-duplicates cannot determine its band.
_NEAREST_BUCKETS = 3

_FITTED_LENGTHS = [round(2 ** (step / 4)) for step in range(16, 97)]

_UTF8_LEAD_BYTES = bytes(byte for byte in range(256) if byte >> 6 != 0b10)
_NON_WHITESPACE_LEAD_BYTES = bytes(
    byte for byte in _UTF8_LEAD_BYTES if byte not in WHITESPACE
)

_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_COMPARISON_SCHEMA = """
    min_ratio double, max_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""
_METRICS_SCHEMA = f"{_STATISTICS_SCHEMA}, ratio double, {_COMPARISON_SCHEMA}"


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable Zstandard compression ratios at a given compression ``level``.

    The ratio of the full text must be within the band for its length. In addition, at most ``max_chunk_share`` of its
    chunks of ``chunk_bytes`` may be out of band, which catches low-quality sections that the overall ratio masks.

    ``by_width`` holds per-script limits, keyed by bytes per character rounded to the nearest 0.5. Other widths fall
    back to ``limits``.
    """

    limits: Limits = PROSE_LIMITS
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    level: int = 3
    by_width: Mapping[float, Limits] = field(default_factory=dict)

    def band(
        self, length: int | np.ndarray, width: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratio for ``length`` bytes at ``width`` bytes per character."""
        lengths, lows, highs = zip(*self.by_width.get(width, self.limits))
        log_length = np.log(np.maximum(length, 1))
        return np.interp(log_length, np.log(lengths), lows), np.interp(
            log_length, np.log(lengths), highs
        )

    def ratios(self, texts: Sequence[bytes]) -> list[float | None]:
        """Return each text's compressed size divided by its raw size, or None for an empty text."""
        compress = zstandard.ZstdCompressor(
            level=self.level, write_content_size=False
        ).compress
        return [len(compress(text)) / len(text) if text else None for text in texts]

    def chunk_ratios(self, texts: Sequence[bytes]) -> list[list[float]]:
        """Return the compression ratios of each text's chunks."""
        chunks_by_text = [self._chunks(text) for text in texts]
        ratios = iter(
            self.ratios([chunk for chunks in chunks_by_text for chunk in chunks])
        )
        return [[next(ratios) for _ in chunks] for chunks in chunks_by_text]

    def compare(
        self,
        lengths: np.ndarray,
        widths: np.ndarray,
        chunk_ratios: Sequence[Sequence[float]],
    ) -> list:
        """Return columns with each text's band limits and its total, below-band and above-band chunk counts."""
        text_bands, chunk_bands = np.empty((2, len(lengths), 2))
        for width in np.unique(widths):
            mask = widths == width
            text_bands[mask] = np.column_stack(self.band(lengths[mask], width))
            chunk_bands[mask] = self.band(self.chunk_bytes, width)
        chunk_counts = [
            (
                len(ratios),
                sum(ratio < low for ratio in ratios),
                sum(ratio > high for ratio in ratios),
            )
            for ratios, (low, high) in zip(chunk_ratios, chunk_bands.tolist())
        ]
        return [*text_bands.T, *zip(*chunk_counts)]

    def measure(self, texts: Sequence[bytes]) -> list:
        """Return a column of compression ratios, followed by the columns from ``compare``."""
        lengths = np.array([len(text) for text in texts])
        return [
            self.ratios(texts),
            *self.compare(
                lengths, _bytes_per_character(texts), self.chunk_ratios(texts)
            ),
        ]

    def _chunks(self, text: bytes) -> list[bytes]:
        """Split a text into equal-sized chunks; the last two may overlap. A text shorter than one chunk has none."""
        last_start = len(text) - self.chunk_bytes
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start >= 0
            else []
        )
        return [text[start : start + self.chunk_bytes] for start in starts]


def fit_bands(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> CompressionBands:
    """Return a copy of ``bands`` with limits fitted to the ratios in ``docs``, by length and bytes per character.

    The fit uses every distinct text that passes the base rules, and assumes most of them are prose. The fewer texts a
    script has, the closer its limits stay to those of ``bands``, and no single text can change them abruptly.
    """
    metrics = _compute_text_metrics(
        docs.select(F.col(text_col).alias("text")), bands, with_chunks=False
    )
    return _fit_bands_from_metrics(
        metrics, bands, _base_rejection_reason(min_words, max_repeat_percent)
    )


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands | None = None,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, compression ratios, a ``kept`` flag and, for rejected rows, a ``reason``.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of their
    words in repeated trigrams. Other texts are kept if they fall within ``bands``. If ``bands`` is omitted,
    ``fit_bands`` first makes an extra pass over ``docs``.

    Words are split on ASCII whitespace. Null text is treated as empty: its counts are 0, its ratio is null and it is
    rejected as too short. Each row is evaluated on its full text, so duplicate rows get the same result. Empty input
    returns no rows, and existing columns with the same names as the added ones are overwritten.
    """
    if bands is None:
        bands = fit_bands(
            docs,
            min_words=min_words,
            max_repeat_percent=max_repeat_percent,
            text_col=text_col,
        )
    metrics = with_text_columns(
        docs,
        text_col,
        _METRICS_SCHEMA,
        lambda texts: [*_statistics(texts), *bands.measure(texts)],
    )
    return _with_filter_result(
        metrics, bands, _base_rejection_reason(min_words, max_repeat_percent)
    )


def report_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns added by ``apply_quality_rules``, with the same edge-case handling.

    The text is not returned, so it is read and compressed only once. The materialised metrics are reused for both
    fitting and filtering.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    base_reason = _base_rejection_reason(min_words, max_repeat_percent)
    metrics = runtime.saved(
        _compute_text_metrics(texts, CompressionBands(), with_chunks=True)
    )
    bands = _fit_bands_from_metrics(metrics, CompressionBands(), base_reason)
    schema = StructType.fromDDL(_COMPARISON_SCHEMA)

    @F.arrow_udf(schema)
    def compare_to_bands(
        lengths: pa.Array, widths: pa.Array, chunk_ratios: pa.Array
    ) -> pa.Array:
        columns = bands.compare(
            lengths.to_numpy(), widths.to_numpy(), chunk_ratios.to_pylist()
        )
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), schema.names)

    compared = metrics.withColumn(
        "compared",
        compare_to_bands.asNondeterministic()("length", "width", "chunk_ratios"),
    )
    stat_cols = StructType.fromDDL(_STATISTICS_SCHEMA).names
    return _with_filter_result(
        compared.select("doc_id", *stat_cols, "ratio", "compared.*"), bands, base_reason
    )


def repeated_words(words: Words, ngram_size: int = REPEAT_WINDOW) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring at least twice in that text."""
    starts = np.flatnonzero(words.remaining >= ngram_size)
    keys = words.window(ngram_size)[starts] + mix64(
        words.owners[starts].view(np.uint64)
    )
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    duplicates = np.flatnonzero(keys[1:] == keys[:-1])
    repeated_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
    covered = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        covered[repeated_starts + offset] = True
    return words.total(covered)


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_metrics(
    texts: DataFrame, bands: CompressionBands, *, with_chunks: bool
) -> DataFrame:
    """Replace ``text`` with its hash, statistics, size and compression ratios."""

    def measure(batch: Sequence[bytes]) -> list:
        chunk_ratios = bands.chunk_ratios(batch) if with_chunks else [None] * len(batch)
        return [
            *_statistics(batch),
            _bytes_per_character(batch),
            [len(text) for text in batch],
            bands.ratios(batch),
            chunk_ratios,
        ]

    schema = f"{_STATISTICS_SCHEMA}, width double, length long, ratio double, chunk_ratios array<double>"
    return (
        with_text_columns(texts, "text", schema, measure)
        .withColumn("text_hash", F.xxhash64("text"))
        .drop("text")
    )


def _fit_bands_from_metrics(
    metrics: DataFrame, bands: CompressionBands, base_reason: Column
) -> CompressionBands:
    passed = metrics.filter(base_reason.isNull() & (F.col("length") > 0))
    distinct = passed.select("text_hash", "width", "length", "ratio").distinct()

    # Rounding bounds the number of distinct values the exact percentile must track, regardless of bucket size.
    quartiles = F.percentile(F.round("ratio", 3), [0.25, 0.5, 0.75])
    buckets = distinct.groupBy("width", F.floor(2 * F.log2("length"))).agg(
        F.count("*"), F.avg("length"), quartiles
    )
    stats_by_width = {}
    for width, _, count, length, ratios in sorted(buckets.collect()):
        stats_by_width.setdefault(width, []).append(
            [min(count / FULL_BUCKET_TEXTS, 1), length, *ratios]
        )
    fitted_limits = {
        width: _fit_limits(np.array(rows), bands, width)
        for width, rows in stats_by_width.items()
    }
    return replace(bands, by_width={**bands.by_width, **fitted_limits})


def _with_filter_result(
    metrics: DataFrame, bands: CompressionBands, base_reason: Column
) -> DataFrame:
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(base_reason.isNotNull(), base_reason)
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            n_outlier_chunks > bands.max_chunk_share * F.col("n_chunks"),
            "chunks_out_of_band",
        )
    )
    return metrics.withColumns(
        {
            "base_failed": base_reason.isNotNull(),
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _base_rejection_reason(min_words: int, max_repeat_percent: int) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < min_words, "too_short").when(
        is_repetitive, "repeated_words"
    )


def _fit_limits(
    bucket_stats: np.ndarray, fallback: CompressionBands, width: float
) -> Limits:
    """Fit the limits for one script from per-bucket rows of weight, mean length and three quartiles.

    The compression ratio of prose is nearly linear in ``1 / sqrt(length)``. This trend is fitted across buckets and
    used to extrapolate their quartiles to lengths with few texts. The result is blended with ``fallback``, with a
    confidence based on the total weight of all buckets or of those near each length, whichever gives more.
    """
    weights = bucket_stats[:, 0]
    lengths = bucket_stats[:, 1]
    quartiles = bucket_stats[:, 2:]
    inv_sqrt_lengths = lengths**-0.5
    medians = quartiles[:, 1]
    trend_weight = np.clip((weights.sum() - 1) / (_NEAREST_BUCKETS - 1), 0, 1)
    i, j = np.triu_indices(len(bucket_stats), 1)
    slopes = (medians[i] - medians[j]) / (inv_sqrt_lengths[i] - inv_sqrt_lengths[j])
    slope = (
        trend_weight * _weighted_median(slopes, weights[i] * weights[j])
        if trend_weight
        else 0.0
    )
    intercepts = quartiles - slope * inv_sqrt_lengths[:, None]
    limits = []
    for length in _FITTED_LENGTHS:
        log_distances = abs(np.log2(lengths / length))
        nearest = np.argsort(log_distances)
        local_weights = np.diff(
            np.minimum(np.cumsum(weights[nearest]), _NEAREST_BUCKETS), prepend=0
        )
        q1, median, q3 = (
            _weighted_median(row, local_weights) + slope * length**-0.5
            for row in intercepts[nearest].T
        )
        low = median - max(IQR_MULTIPLIER * (median - q1), MIN_MARGINS[0] * median)
        high = median + max(IQR_MULTIPLIER * (q3 - median), MIN_MARGINS[1] * median)
        confidence = max(trend_weight, weights @ np.clip(2 - 2 * log_distances, 0, 1))
        if confidence < 1:
            low, high = confidence * np.array([low, high]) + (
                1 - confidence
            ) * np.array(fallback.band(length, width))
        limits.append((length, float(low), float(high)))
    return limits


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median, interpolated so that it changes gradually with the weights."""
    order = [index for index in np.argsort(values) if weights[index] > 0]
    return float(
        np.interp(
            weights.sum() / 2,
            np.cumsum(weights[order]) - weights[order] / 2,
            values[order],
        )
    )


def _bytes_per_character(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's mean bytes per character, rounded to the nearest 0.5."""
    n_chars = np.maximum(count_bytes(texts, _UTF8_LEAD_BYTES), 1)
    return np.round(2 * np.array([len(text) for text in texts]) / n_chars) / 2


def _statistics(texts: Sequence[bytes]) -> list:
    words = Words(texts)
    return [
        words.counts,
        count_bytes(texts, _NON_WHITESPACE_LEAD_BYTES),
        count_bytes(texts, SYMBOLS),
        [count_duplicate_lines(text) for text in texts],
        repeated_words(words),
    ]
