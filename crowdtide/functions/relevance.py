"""Keyword filters that remove spam and off-topic posts before expensive text model inference."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtide import lexicon
from crowdtide.functions.numbers import any_of, total
from crowdtide.functions.text import contains_any, has_min_words

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


@dataclass(frozen=True)
class RelevanceRules:
    """The basic, advanced and trading relevance filters, with their keyword lists and thresholds.

    Methods take the original and lowercased text separately, so an operator only needs to lowercase it once per row.
    """

    topic_terms: tuple[str, ...] = lexicon.CRYPTO_TERMS + lexicon.FINANCE_TERMS
    spam_terms: tuple[str, ...] = lexicon.SPAM_TERMS
    min_words: int = 5

    entity_terms: tuple[str, ...] = lexicon.ENTITY_TERMS
    financial_words: tuple[str, ...] = lexicon.FINANCIAL_WORDS
    entity_weight: float = 2.0
    financial_weight: float = 1.5
    price_weight: float = 1.0
    min_score: float = 1.0

    coin_terms: tuple[str, ...] = lexicon.COIN_TERMS
    trading_terms: tuple[str, ...] = lexicon.TRADING_TERMS
    trading_spam_terms: tuple[str, ...] = lexicon.TRADING_SPAM_TERMS
    min_trading_length: int = 10

    def has_topic(self, lowered: Column) -> Column:
        """Check whether the text mentions a crypto or finance topic."""
        return contains_any(lowered, self.topic_terms)

    def has_spam(self, lowered: Column) -> Column:
        """Check whether the text contains a spam term."""
        return contains_any(lowered, self.spam_terms)

    def passes_basic(self, lowered: Column) -> Column:
        """Check that the text is on topic, is not spam and has at least ``min_words`` words."""
        return (
            self.has_topic(lowered)
            & ~self.has_spam(lowered)
            & has_min_words(lowered, self.min_words)
        )

    def score(self, text: Column, lowered: Column) -> Column:
        """Sum the weights of the matched evidence types: named entities, financial terms and prices."""
        return total(
            F.when(matched, weight).otherwise(0.0)
            for weight, matched in self._evidence(text, lowered)
        )

    def has_evidence(self, text: Column, lowered: Column) -> Column:
        """Check whether the score reaches ``min_score``, short-circuiting when any single match is sufficient."""
        evidence = self._evidence(text, lowered)
        if all(weight >= self.min_score > 0 for weight, _ in evidence):
            return any_of(matched for _, matched in evidence)
        return self.score(text, lowered) >= self.min_score

    def passes_advanced(self, text: Column, lowered: Column) -> Column:
        """Check that the text passes the basic filter and reaches ``min_score``."""
        return self.passes_basic(lowered) & self.has_evidence(text, lowered)

    def passes_trading(self, lowered: Column) -> Column:
        """Check that the text names a coin, has a trading term or figure, is not spam and meets the minimum length."""
        return (
            contains_any(lowered, self.coin_terms)
            & (
                contains_any(lowered, self.trading_terms)
                | lowered.rlike(lexicon.TRADING_FIGURE_PATTERN)
            )
            & ~contains_any(lowered, self.trading_spam_terms)
            & (F.length(lowered) >= self.min_trading_length)
        )

    def _evidence(self, text: Column, lowered: Column) -> list[tuple[float, Column]]:
        whole_word_pattern = f"(?<!{_WORD_CHARACTER})(?:{'|'.join(self.financial_words)})(?!{_WORD_CHARACTER})"
        return [
            (self.entity_weight, contains_any(lowered, self.entity_terms)),
            (
                self.financial_weight,
                lowered.rlike(lexicon.AMOUNT_PATTERN)
                | lowered.rlike(whole_word_pattern),
            ),
            (self.price_weight, text.rlike(lexicon.PRICE_PATTERN)),
        ]


DEFAULT_RULES = RelevanceRules()
