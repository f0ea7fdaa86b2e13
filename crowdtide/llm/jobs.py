"""Corpus processing jobs. Each takes a SparkSession, a data directory and keyword options, and returns a report.

Jobs that write output accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import datetime
import json
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtide import runtime
from crowdtide.errors import ModelError
from crowdtide.llm import (
    decontamination,
    domains,
    line_dedup,
    mixing,
    pii,
    quality_classifier,
    spelling,
    token_shards,
)
from crowdtide.llm.minhash import MinHash
from crowdtide.llm.near_duplicates import find_near_duplicates
from crowdtide.llm.prefix_trie import build_prefix_trie, with_ending_digests
from crowdtide.llm.quality_rules import report_quality
from crowdtide.llm.simhash import SimHash, find_simhash_duplicates
from crowdtide.llm.tables import load_table
from crowdtide.llm.url_lists import apply_url_rules, build_validity_intervals
from crowdtide.llm.warc_reader import read_warc
from crowdtide.llm.warc_writer import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    write_warc,
)
from crowdtide.sources import filesystem

# Minimum score for a document to be classified as good. Below 0.5 because discarding good text is the costlier error.
QUALITY_THRESHOLD = 0.3

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

MIXTURE_REPORT = "reports/mixture.json"


def check_url_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    expire_days: int | None = None,
    captures: DataFrame | None = None,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Check each capture against the blocklist and allowlist as of its fetch time.

    ``captures`` and ``entries`` default to the ``captures`` and ``url_lists`` tables.
    """
    captures = load_table(spark, data_dir, "captures") if captures is None else captures
    entries = load_table(spark, data_dir, "url_lists") if entries is None else entries
    return apply_url_rules(
        captures,
        build_validity_intervals(
            entries, expire_days and datetime.timedelta(expire_days)
        ),
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_revisit_bytes: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Write pages to ``warc`` with deduplicated payloads and return the WARC record metadata for each page."""
    warc_dir = f"{runtime.output_folder(spark, output_dir, 'warc')}/warc"
    write_warc(
        load_table(spark, data_dir, "pages"),
        warc_dir,
        min_revisit_bytes=min_revisit_bytes,
    )
    page_id, refers_to = (
        F.col("headers")[name.lower()].cast("long")
        for name in (PAGE_ID_HEADER, REFERS_TO_PAGE_ID_HEADER)
    )
    return read_warc(spark, warc_dir, with_payload=False).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
        "target_uri",
    )


def check_quality_rules(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Check each document against the length, word repetition and compression ratio rules."""
    quality_report = report_quality(
        load_table(spark, data_dir, "documents"), min_words=min_words
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    chunk_cols = "n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"
    return quality_report.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio", *chunk_cols
    )


def deduplicate_lines(
    spark: SparkSession, data_dir: str, *, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop long lines shared by many documents and return each document's line counts and cleaned text digest."""
    docs = load_table(spark, data_dir, "documents")
    cleaned_docs = line_dedup.drop_common_lines(
        docs, min_chars=min_chars, min_docs=min_docs
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_lines", "n_dropped", digest)


def report_personal_data(
    spark: SparkSession, data_dir: str, *, examples: DataFrame | None = None
) -> DataFrame:
    """Count emails, IP addresses, card numbers and phone numbers per document, and list all detected PII spans.

    Spans come from pattern matches and the tagger, and are formatted as kind:start:end. The tagger is trained on
    ``examples``, which defaults to the ``pii_examples`` table.
    """
    tagger = pii.train_tagger(
        load_table(spark, data_dir, "pii_examples") if examples is None else examples
    )
    tagged_docs = pii.find_personal_data(
        load_table(spark, data_dir, "documents"), tagger
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    count_cols = [
        (F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in pii.PATTERNS
    ]
    digest = F.sha2(_written(pattern_spans), 256).alias("base_sha256")
    return tagged_docs.select(
        "doc_id", *count_cols, digest, _written(F.col("spans")).alias("spans")
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    output_dir: str | None = None,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Write token ids to searchable shards in ``tokens`` and return each document's offset, length and checksum.

    The tokenizer defaults to byte_bpe_50k.json in the directory set by the TOKENIZER_DIR environment variable.
    """
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise ModelError("Name a tokenizer file or set TOKENIZER_DIR.")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    shard_dir = f"{runtime.output_folder(spark, output_dir, 'tokens')}/tokens"
    token_shards.write_token_shards(
        _get_or_load_documents(spark, data_dir, docs),
        shard_dir,
        tokenizer_file,
        end_id=end_id,
    )
    tokenized_docs = token_shards.read_documents(spark, shard_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def plan_domain_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    domain_col: str = "lang",
    weights: Sequence[str] = (),
    exponent: float = 0.7,
    max_rate: float = 4.0,
    min_kept_share: float = 0.0,
    total_tokens: float | None = None,
    output_dir: str | None = None,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Compute per-document sampling rates and copy counts so that each domain reaches its target share of words.

    A classifier is trained on the ``domain_col`` of the reviewed documents in ``labels``, then classifies every
    document from its text alone. ``weights`` are domain=weight pairs such as en=0.5. If omitted, a domain's target is
    proportional to its current size raised to ``exponent``. A domain too small to reach its share while retaining
    ``min_kept_share`` of all words stays under target. ``total_tokens`` defaults to the largest total the weights
    allow, capped at the corpus size. Available, target and expected words per domain are written to ``mixture.json``.
    """
    output_root = runtime.output_folder(spark, output_dir, MIXTURE_REPORT)
    docs = _get_or_load_documents(spark, data_dir, docs)
    domain_labels = docs.select("doc_id", domain_col).join(
        load_table(spark, data_dir, "labels"), "doc_id", "left_semi"
    )
    model = domains.train_domain_model(docs, domain_labels, label_col=domain_col)
    classified_docs = domains.with_domain_posteriors(
        docs.select("doc_id", "text"), model
    )
    metadata_cols = F.xxhash64("text").alias("text_hash"), F.col("n_words").alias(
        "n_tokens"
    )
    doc_posteriors = runtime.materialize(
        classified_docs.select("doc_id", *metadata_cols, "posteriors")
    )
    domain_weights = {
        name: float(weight)
        for name, _, weight in (pair.rpartition("=") for pair in weights)
    }
    limits = {
        "max_rate": max_rate,
        "min_kept_share": min_kept_share,
        "total_tokens": total_tokens,
    }
    mixture = mixing.fit_mixture(
        doc_posteriors,
        model.domains,
        domain_weights or None,
        exponent=exponent,
        **limits,
    )
    filesystem.create_text(
        spark, f"{output_root}/{MIXTURE_REPORT}", json.dumps(mixture.report())
    )
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    target_shares = (mixture.targets / (mixture.targets.sum() or 1)).tolist()
    return mixing.with_sampling_rates(doc_posteriors, mixture).select(
        "doc_id",
        "n_tokens",
        F.element_at(F.lit(model.domains), top_domain_index).alias("domain"),
        F.element_at(F.lit(target_shares), top_domain_index).alias("target_share"),
        "posteriors",
        "rate",
        "copies",
        "text_hash",
    )


def report_contamination(
    spark: SparkSession, data_dir: str, *, width: int = 13
) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, width=width).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_documents(
    spark: SparkSession, data_dir: str, *, max_examples: int = 10_000
) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out, then score every document."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = load_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality_classifier.train_quality_model(
        docs, train_labels, metadata=["n_chars"], max_examples=max_examples
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_docs = quality_classifier.score_quality(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents with MinHash and flag the document to keep in each cluster."""
    docs = load_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words, min_percent)).drop(
        "text_hash"
    )


def describe_prefix_trie(
    spark: SparkSession,
    data_dir: str,
    *,
    turns: DataFrame | None = None,
    conversations: DataFrame | None = None,
) -> DataFrame:
    """Return conversation counts, branch counts and bytes saved by sharing for each distinct conversation prefix.

    ``turns`` defaults to the ``conversations`` table. A node is identified by its depth and minimum conversation id.
    """
    trie = build_prefix_trie(
        load_table(spark, data_dir, "conversations") if turns is None else turns,
        conversations,
    )
    metric_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return with_ending_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *metric_cols, "ends_sha256"
    )


def group_by_simhash(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, and flag the document to keep in each cluster."""
    clusters = find_simhash_duplicates(
        load_table(spark, data_dir, "documents"), SimHash(shingle_words, radius)
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("text_hash")


def group_spellings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = 5,
    min_count: int = 3,
    occurrences: DataFrame | None = None,
) -> DataFrame:
    """Return the corpus vocabulary, mapping each spelling variant to its more frequent form.

    ``occurrences`` has one row per occurrence of a ``word``, and defaults to the letter sequences in the documents.
    """
    if occurrences is None:
        occurrences = spelling.word_occurrences(
            load_table(spark, data_dir, "documents"), min_length=min_length
        )
    vocabulary = spelling.count_words(
        occurrences, min_length=min_length, min_count=min_count
    )
    return spelling.group_spelling_variants(vocabulary)


def _get_or_load_documents(
    spark: SparkSession, data_dir: str, docs: DataFrame | None
) -> DataFrame:
    return load_table(spark, data_dir, "documents") if docs is None else docs


def _written(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")
