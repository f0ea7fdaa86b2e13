"""DuckDB SQL expressions shared by the jobs' reference queries."""

from collections.abc import Iterable

from crowdtide import schemas

# Unicode whitespace, for use inside a regex character class.
SPACE = r"\t-\r\x{85}\pZ"


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def lowered(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB's ``lower`` lacks the dotted capital I and final sigma rules."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '([\p{{Lu}}\p{{Ll}}])Σ($|\PL)', '\1ς\2', 'g'))"


def words(text: str) -> str:
    """Return SQL that counts words, treating null as an empty string."""
    return f"len(regexp_extract_all(coalesce({text}, ''), '[^{SPACE}]+'))"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Return SQL that checks whether the text contains any of ``terms``."""
    return f"regexp_matches({text}, '{'|'.join(terms)}')"


def parse_date(text: str) -> str:
    """Return SQL that parses a YYYY-MM-DD date, yielding null for invalid input."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} > '0001' THEN try({text}::DATE) END"


def latest_fetch(table: str, keys: str) -> str:
    """Return SQL that selects the most recently fetched record for each key."""
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC) = 1"


def current_bars(table: str, time_column: str) -> str:
    """Return SQL that selects the latest fetch of each bar and replaces non-finite values with null."""
    cleaned_columns = ", ".join(
        f"{finite(name)} AS {name}" for name in schemas.BAR_VALUES
    )
    return f"SELECT * REPLACE ({cleaned_columns}) FROM ({latest_fetch(table, f'symbol, {time_column}')})"


def text_scores(texts_query: str, model: str, labels: Iterable[str]) -> str:
    """Return SQL for a linear model's ``logits``, ``probs`` and 1-based argmax ``best`` per distinct ``text``."""
    logit_template = "coalesce(sum(weight) FILTER (class_label = '{0}'), 0)"
    return f"""
WITH tokens AS (
    SELECT text, lower(unnest(list_append(regexp_extract_all(text, '[A-Za-z0-9]+')[:512], '<bias>'))) AS feature
    FROM (SELECT DISTINCT text FROM ({texts_query}))
), summed AS (
    SELECT text, [{format_each(logit_template, (label.split()[0] for label in labels))}] AS logits
    FROM tokens LEFT JOIN (FROM model_weights WHERE model_name = '{model}') USING (feature)
    GROUP BY text
), raised AS (
    SELECT *, [exp(logit - list_max(logits)) FOR logit IN logits] AS masses FROM summed
)
SELECT text, logits, [mass / list_sum(masses) FOR mass IN masses] AS probs,
    list_position(logits, list_max(logits)) AS best
FROM raised"""


FILE_DATE = parse_date(r"regexp_extract(file_name, '\d{4}-\d\d-\d\d')")
FILE_TIME = (
    r"coalesce(nullif(regexp_extract(file_name, '_(\d{4})\.csv', 1), ''), 'Unknown')"
)
COIN_PREFIX = "if(lower(subreddit) = 'cryptomarkets', 'Crypto', upper(subreddit)) || ' price outlook: '"
