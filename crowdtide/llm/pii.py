"""Detect and mask personal data (PII) using strict regexes for four kinds and a trained tagger for what they miss."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.llm.frames import to_utf8_bytes, with_text_columns
from crowdtide.llm.tagger import Span, SpanTagger
from crowdtide.llm.words import DIGITS, count_bytes

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_LABELS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Viterbi decoding runs one step per word of the longest line in a chunk, so larger chunks amortize the cost.
_CHUNK_BYTES = 2 * 1024 * 1024


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each kind. To run in linear time on any text, the email pattern also consumes
# words that have no domain, and the IP pattern never starts in the middle of a number.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def train_tagger(
    examples: DataFrame, *, max_examples: int = 5000, text_col: str = "text"
) -> SpanTagger:
    """Train a tagger on short texts labelled with ``spans``, each a ``kind`` with ``start``/``end`` character offsets.

    Training runs on the driver, on at most ``max_examples`` rows sampled by hash. Null texts and span lists are treated
    as empty, and incomplete spans are ignored. A tagger trained without any spans detects nothing.
    """
    encoded = examples.select(to_utf8_bytes(text_col).alias("text"), "spans")
    sample = (
        encoded.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pydict()
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in row_spans or [] if span]
        for row_spans in sample["spans"]
    ]
    return SpanTagger.fit(
        sample["text"],
        [
            [span for span in row_spans if span[0] and None not in span]
            for row_spans in spans
        ],
    )


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in characters, and ``end`` is exclusive. The regexes produce the leftmost matches of each kind that pass
    validation. Tagger spans are added unless regex matches fully cover them. Spans are sorted by kind, with those in
    ``PATTERNS`` first, and then by start.

    A null text is treated as empty and has no spans. Each row is scanned independently and in full. Empty input returns
    no rows, and an existing ``spans`` column is replaced.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return with_text_columns(
        docs,
        text_col,
        f"spans {SPANS_TYPE}",
        lambda texts: [_find_all_spans(texts, broadcast_tagger.value)],
        chunk_bytes=_CHUNK_BYTES,
    )


def mask_personal_data(
    docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Add ``masked_text`` and ``n_masked``, replacing ``find_personal_data`` spans with placeholders like ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's kind. A null text becomes an empty string.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_chunk(texts: list[bytes]) -> list:
        return list(
            zip(*map(_mask, texts, _find_all_spans(texts, broadcast_tagger.value)))
        )

    return with_text_columns(
        docs,
        text_col,
        "masked_text string, n_masked long",
        mask_chunk,
        chunk_bytes=_CHUNK_BYTES,
    )


def evaluate_tagger(
    examples: DataFrame, tagger: SpanTagger, *, text_col: str = "text"
) -> DataFrame:
    """Compute the tagger's ``precision`` and ``recall`` per ``kind`` on examples in the ``train_tagger`` format.

    A span is correct only if its kind, start and end all match. A metric with a zero denominator is null. Null texts
    and span lists are treated as empty, incomplete spans are ignored, and duplicate rows are each counted.
    """
    broadcast_tagger = examples.sparkSession.sparkContext.broadcast(tagger)
    fields = "kind", "start", "end"
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[name].alias(name) for name in fields))
    ).cast(_LABELS_TYPE)
    complete_spans = F.filter(
        spans,
        lambda span: (span["kind"] != "") & (span["start"] + span["end"]).isNotNull(),
    )
    labels = F.coalesce(complete_spans, F.array().cast(_LABELS_TYPE))
    labelled_texts = examples.select(
        F.col(text_col).alias("text"), labels.alias("labelled")
    )
    predictions = with_text_columns(
        labelled_texts,
        "text",
        f"tagged {_LABELS_TYPE}",
        lambda texts: [broadcast_tagger.value.tag(texts)],
    )
    exploded = predictions.select(
        "labelled",
        "tagged",
        F.explode(F.array_union("labelled", "tagged")).alias("span"),
    )
    is_labelled, is_tagged = (
        F.array_contains(name, F.col("span")) for name in ("labelled", "tagged")
    )
    return exploded.groupBy("span.kind").agg(
        F.count_if(is_labelled).alias("n_labelled"),
        F.count_if(is_tagged).alias("n_tagged"),
        F.try_divide(F.count_if(is_labelled & is_tagged), F.count_if(is_tagged)).alias(
            "precision"
        ),
        F.try_divide(
            F.count_if(is_labelled & is_tagged), F.count_if(is_labelled)
        ).alias("recall"),
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans in ``text`` that match ``PATTERNS``, ordered by kind and then by start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_all_spans(texts: Sequence[bytes], tagger: SpanTagger) -> list[list[tuple]]:
    kind_ranks = {kind: rank for rank, kind in enumerate(PATTERNS)}
    results = []
    for text, tagger_spans, n_trigger_bytes in zip(
        texts, tagger.tag(texts), count_bytes(texts, DIGITS + b"@")
    ):
        pattern_spans = (
            find_pattern_spans(text.decode(errors="replace")) if n_trigger_bytes else []
        )
        coverage = bytearray(len(text) if tagger_spans else 0)
        for _, start, end in pattern_spans if tagger_spans else []:
            coverage[start:end] = b"\1" * (end - start)
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (kind, start, end, False)
            for kind, start, end in tagger_spans
            if 0 in coverage[start:end]
        ]
        results.append(
            sorted(
                spans, key=lambda span: (kind_ranks.get(span[0], len(kind_ranks)), span)
            )
        )
    return results


def _mask(content: bytes, spans: list[tuple]) -> tuple[str, int]:
    text = content.decode(errors="replace")
    parts = []
    position = 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts.append(f"{text[position:start]}<{kind.upper()}>")
        position = max(position, end)
    return "".join(parts) + text[position:], len(parts)
