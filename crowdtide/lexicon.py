"""Default keyword lists, patterns and candidate labels.

Terms match as substrings of lowercased text, including inside words. Patterns use Java regex syntax, where
``\\p{Nd}`` is any Unicode decimal digit.
"""

# Topic keywords for the relevance filter.
CRYPTO_TERMS = (
    "bitcoin",
    "btc",
    "ethereum",
    "eth",
    "crypto",
    "blockchain",
    "mining",
    "hodl",
    "whale",
    "pump",
    "dump",
    "bull",
    "bear",
    "market",
    "price",
    "trading",
    "invest",
    "buy",
    "sell",
    "moon",
    "lambo",
    "dip",
    "ath",
    "support",
    "resistance",
    "volume",
    "rally",
    "crash",
    "correction",
    "halving",
)
FINANCE_TERMS = (
    "portfolio",
    "profit",
    "loss",
    "gain",
    "return",
    "roi",
    "analysis",
    "prediction",
    "forecast",
    "signal",
    "indicator",
    "technical",
    "fundamental",
    "chart",
    "pattern",
    "trend",
)

# Spam keywords for the general filter and the trading filter.
SPAM_TERMS = (
    "subscribe",
    "follow me",
    "telegram",
    "discord",
    "join our",
    "check out my",
    "click here",
    "free coins",
    "airdrop",
    "giveaway",
)
TRADING_SPAM_TERMS = (
    "subscribe",
    "telegram",
    "discord",
    "airdrop",
    "giveaway",
    "follow me",
    "check my profile",
)

# Evidence that adds to the relevance score: named entities, financial terms and figures.
ENTITY_TERMS = (
    "bitcoin",
    "btc",
    "ethereum",
    "eth",
    "satoshi",
    "vitalik",
    "coinbase",
    "binance",
)
FINANCIAL_WORDS = (
    "gains?",
    "losses?",
    "profits?",
    "bull(?:ish)?",
    "bear(?:ish)?",
    "long",
    "short",
)
AMOUNT_PATTERN = r"\$\p{Nd}|\p{Nd}[k%]"
PRICE_PATTERN = r"\$\p{Nd}|\p{Nd}(?:[k%]|\.\p{Nd})"

# The trading filter requires a coin term plus a trading term or figure.
COIN_TERMS = ("bitcoin", "btc", "ethereum", "eth", "crypto")
TRADING_TERMS = (
    "buy",
    "sell",
    "hold",
    "hodl",
    "accumulate",
    "dump",
    "bullish",
    "bearish",
    "moon",
    "crash",
    "pump",
    "dip",
    "support",
    "resistance",
    "breakout",
    "pattern",
    "chart",
    "investment",
    "portfolio",
    "profit",
    "loss",
    "gains",
    "price",
    "target",
    "prediction",
    "forecast",
    "rally",
)
TRADING_FIGURE_PATTERN = r"\$\p{Nd}|\p{Nd}[%kx]"

# The general market subreddit, and the terms that assign its posts to a coin.
MARKET_SUBREDDIT = "cryptomarkets"
COIN_MENTIONS = {"btc": ("bitcoin", "btc"), "eth": ("ethereum", "eth", "ether")}

# Keyword counters. The first three decide the rule vote; the others are kept for the audit record.
KEYWORD_COUNTERS = {
    "buy_signals": ("buy", "buying", "accumulate", "long", "bullish", "moon", "pump"),
    "sell_signals": ("sell", "selling", "dump", "short", "bearish", "crash", "exit"),
    "hold_signals": ("hold", "hodl", "diamond hands", "keep", "maintain"),
    "urgency": ("now", "today", "asap", "quickly", "immediately"),
    "confidence_words": ("definitely", "certainly", "guaranteed", "sure", "confident"),
    "risk_warnings": ("dyor", "not financial advice", "nfa", "risk", "careful"),
}

# Stop words removed during tokenization.
STOP_WORDS = (
    "about",
    "after",
    "am",
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "but",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
    "my",
    "not",
    "of",
    "on",
    "or",
    "our",
    "so",
    "that",
    "the",
    "this",
    "to",
    "was",
    "we",
    "what",
    "will",
    "with",
    "you",
    "your",
)

# Candidate labels for the text models. Ties go to the earlier label.
SENTIMENT_LABELS = ("negative", "neutral", "positive")
SIGNAL_CANDIDATES = (
    "buy cryptocurrency recommendation",
    "sell cryptocurrency recommendation",
    "hold cryptocurrency recommendation",
    "neutral cryptocurrency discussion",
)
THRESHOLD_CANDIDATES = (
    "buy cryptocurrency",
    "sell cryptocurrency",
    "hold cryptocurrency",
    "irrelevant to trading cryptocurrency",
)
