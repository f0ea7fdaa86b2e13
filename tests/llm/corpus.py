"""Synthetic texts and small datasets for the corpus tests."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType

from tests.helpers import make_arrow_table, write_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or st ing tion".split(),
    "de": "ch ung ein ge ver keit sch ü ß zu lich pf tz au ie ä".split(),
    "fr": "le eau oi é que ment ç ai eux è tre ier ê ou pa vi".split(),
}

# Edge cases: null, empty and whitespace-only text, unusual separators, non-Latin scripts, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE école İstanbul ΣΟΦΟΣ\xa0no-break\u2028next 中文 🙂 a\x00b",
    "\n\nline\r\nline\r\nline\n\n",
    "x" * 70_000,
]


def generate_prose(n_words: int, seed: int = 0, lang: str = "en") -> str:
    """Generate synthetic sentences in lines of about forty words."""
    rng = random.Random(f"{lang} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [34, 3, 2, 1])[0] for word in words
    ).strip()


def noise(length: int, seed: int = 0) -> str:
    """Generate space-separated tokens of random letters, digits and symbols."""
    return "".join(
        random.Random(seed).choices(
            string.ascii_letters + string.digits + "+/=_-~^       ", k=length
        )
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def document_rows(texts, lang: str | None = "en", first_id: int = 0) -> list[tuple]:
    return [
        (first_id + n, text, lang, "web", None if text is None else len(text))
        for n, text in enumerate(texts)
    ]


def write_folder(folder: Path, **tables) -> str:
    """Write the given tables and return the data directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(
            folder,
            name,
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
