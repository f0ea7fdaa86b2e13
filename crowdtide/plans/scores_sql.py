"""DuckDB reference query for the contents of the text score cache."""

from collections.abc import Sequence

from crowdtide import lexicon
from crowdtide.plans import posts_sql, sentiment_sql
from crowdtide.plans.common_sql import text_scores


def _select_stored_scores(
    model: str, labels: Sequence[str], texts_query: str, probs_expr: str
) -> str:
    return f"""(
WITH inputs AS (SELECT text, count(*) AS input_count FROM ({texts_query}) GROUP BY text)
SELECT '{model}' AS model_name, text AS input_text, {probs_expr} AS probs, input_count
FROM inputs JOIN ({text_scores("FROM inputs", model, labels)}) USING (text)
WHERE '{model}' IN (SELECT model_name FROM model_weights))"""


_SENTIMENT_INPUTS = f"SELECT unnest([plain_text, prefixed_text]) AS text FROM ({sentiment_sql.MASKED_TEXT})"
_SIGNAL_INPUTS = f"SELECT {posts_sql.MODEL_TEXT} AS text FROM snapshot_posts"

STORED_SCORES = f"""
{_select_stored_scores("sentiment", lexicon.SENTIMENT_LABELS, _SENTIMENT_INPUTS, "[round_even(p, 4) FOR p IN probs]")}
UNION ALL {_select_stored_scores("bart", lexicon.SIGNAL_CANDIDATES, _SIGNAL_INPUTS, "probs")}"""
