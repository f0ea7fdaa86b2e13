"""Column expressions to compose, mask, clean and search post text. Null text is treated as an empty string."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions.numbers import any_of, total

# Characters with the Unicode White_Space property. Spark's ``trim`` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

TITLE_MARKER = " [TITLE] "

# Length thresholds, in code points, below which a title or body is too short to represent its post.
SHORT_TITLE_LENGTH = 10
SHORT_BODY_LENGTH = 20

# Patterns replaced with a space during cleaning, in order: links, mentions and hashtags, anything but ASCII letters.
LINK_PATTERN = r"(?U)(?:http|www\.)\S+"
TAG_PATTERN = r"[@#][\p{L}\p{Nd}_]+"
NON_LETTER_PATTERN = r"[^A-Za-z]+"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def word_count(text: Column) -> Column:
    """Count words delimited by Unicode whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(r"(?U)\S++"))


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether the text has at least ``min_words`` words. Stops early, so it is cheaper than a full count."""
    return null_to_empty(text).rlike(rf"(?U)^(?:\s*+\S++){{{min_words}}}")


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether the text contains any term. Terms that contain another term are redundant and skipped."""
    search_terms = [
        term
        for term in terms
        if not any(other != term and other in term for other in terms)
    ]
    return any_of(text.contains(term) for term in search_terms)


def count_terms(text: Column, terms: Sequence[str]) -> Column:
    """Sum the non-overlapping occurrences of each term. 'buying' counts for both 'buy' and 'buying'."""
    byte_length = F.octet_length(text)

    def count_occurrences(term: str) -> Column:
        removed_bytes = byte_length - F.octet_length(F.replace(text, F.lit(term)))
        return F.when(
            text.contains(term), removed_bytes / len(term.encode())
        ).otherwise(0)

    return total(map(count_occurrences, terms)).cast("int")


def concat_text(title: Column, body: Column, separator: str = " ") -> Column:
    """Concatenate title and body, keeping the separator even if either is null."""
    return F.concat(null_to_empty(title), F.lit(separator), null_to_empty(body))


def compose_text(title: Column, body: Column, is_comment: Column) -> Column:
    """Build a post's representative text from its stripped title and body.

    Comments use only the body, since their title is inherited. Submissions use the title if the body is short or
    starts with a link. If both parts are long enough they are concatenated; otherwise the longer one is used.
    """
    title_length = F.length(title)
    body_length = F.length(body)
    return (
        F.when(is_comment, body)
        .when((body_length < SHORT_BODY_LENGTH) | body.startswith("http"), title)
        .when(
            (title_length > SHORT_TITLE_LENGTH) & (body_length > SHORT_BODY_LENGTH),
            concat_text(title, body),
        )
        .when(title_length > body_length, title)
        .otherwise(body)
    )


def coin_name(subreddit: Column) -> Column:
    """Return the uppercased subreddit as the coin name, or 'Crypto' for the general market subreddit."""
    return F.when(F.lower(subreddit) == lexicon.MARKET_SUBREDDIT, "Crypto").otherwise(
        F.upper(subreddit)
    )


def outlook_prefix(text: Column, coin: Column) -> Column:
    """Prepend '<coin> price outlook: ' as context for the model. No prefix is added if the coin is null."""
    return F.concat_ws(" price outlook: ", coin, null_to_empty(text))


def mask_tokens(text: Column) -> Column:
    """Mask mentions as '@user' and links as 'http', as sentiment models expect. Only ASCII spaces delimit tokens."""
    text = null_to_empty(text)
    masked = F.regexp_replace(
        F.regexp_replace(text, "(?<![^ ])@[^ ]+", "@user"), "(?<![^ ])http[^ ]*", "http"
    )
    return F.when(contains_any(text, ("@", "http")), masked).otherwise(text)


def clean_text(text: Column) -> Column:
    """Remove links, mentions and hashtags, and join the remaining ASCII words with single spaces. Preserves case."""
    text = null_to_empty(text)
    without_links_or_tags = F.regexp_replace(
        F.regexp_replace(text, LINK_PATTERN, " "), TAG_PATTERN, " "
    )
    plain_text = F.when(
        contains_any(text, ("http", "www.", "@", "#")), without_links_or_tags
    ).otherwise(text)
    return F.trim(F.regexp_replace(plain_text, NON_LETTER_PATTERN, " "))


def is_deleted(text: Column) -> Column:
    """Check whether the text contains a '[deleted]' or '[removed]' marker, ignoring case."""
    return text.contains("[") & text.rlike(r"\[(?i:deleted|removed)\]")


def content_tokens(
    cleaned: Column, stop_words: Sequence[str] = lexicon.STOP_WORDS
) -> Column:
    """Split cleaned text into lowercase tokens, preserving order and dropping single letters and stop words."""
    return F.filter(
        F.split(F.lower(cleaned), " "),
        lambda word: (F.length(word) > 1) & ~word.isin(*stop_words),
    )
