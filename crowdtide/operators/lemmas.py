"""Lemmatization of the content words in a cleaned corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtide.operators.skew import prepare_lookup

# Regular English inflection rules, most specific first. Each holds a pattern, a replacement giving the candidate
# lemma, and whether the rule can be applied without corpus evidence.
INFLECTIONS = (
    (r"^(.{2,})ie[sd]$", "$1y", True),
    (r"^(.+(?:ss|x|ch|sh))es$", "$1", True),
    (r"^(.{2,}[^isu])s$", "$1", True),
    (r"^(.+[aeiou])([bdgmnprt])\2(?:ing|ed)$", "$1$2", True),
    (
        r"^(.*[aeiou].*(?:[cuvz]|[bdgkpt]l|[^s]s)|.*[^aeiou][aiou][bdgk]|.+[^aeo]at)(?:ing|ed)$",
        "$1e",
        True,
    ),
    (r"^(.*[aeiouy].*[^e])(?:ing|ed)$", "$1e", False),
    (r"^(.*[aeiou](?:[^aeiou]{2,}|[aeiou][^aeiou]|[wxy]))(?:ing|ed)$", "$1", True),
    (r"^(?=.{5})(.*[aeiouy].*?)(?:ing|(?<!e)ed)$", "$1", False),
)

# Exceptions to the rules: common irregular forms keyed by lemma, and common words that only look inflected.
IRREGULAR_FORMS = {
    "be": ("been", "being", "were"),
    "begin": ("began", "begun"),
    "break": ("broke", "broken"),
    "buy": ("bought",),
    "child": ("children",),
    "come": ("came",),
    "do": ("did", "does", "done"),
    "fall": ("fallen", "fell"),
    "feel": ("felt",),
    "find": ("found",),
    "forget": ("forgot", "forgotten"),
    "get": ("got", "gotten"),
    "give": ("gave", "given"),
    "go": ("goes", "going", "gone", "went"),
    "have": ("had", "has"),
    "hold": ("held",),
    "keep": ("kept",),
    "know": ("knew", "known"),
    "lose": ("lost",),
    "make": ("made",),
    "man": ("men",),
    "pay": ("paid",),
    "rise": ("risen", "rose"),
    "run": ("ran",),
    "say": ("said",),
    "see": ("saw", "seen"),
    "sell": ("sold",),
    "send": ("sent",),
    "take": ("taken", "took"),
    "tell": ("told",),
    "think": ("thought",),
    "woman": ("women",),
}
UNINFLECTED = (
    "always",
    "anything",
    "during",
    "evening",
    "everything",
    "hundred",
    "morning",
    "news",
    "nothing",
    "perhaps",
    "series",
    "something",
)

# Maximum word-to-lemma frequency ratio. Large corpora are full of misspellings, so rarer lemmas are not evidence.
MAX_RARITY = 50

_CANDIDATE_TYPE = "struct<rule: int, lemma: string, settled: boolean>"


def normalize_lemma_dictionary(entries: DataFrame) -> DataFrame:
    """Trim and lowercase ``word`` and ``lemma``, then deduplicate by word.

    Rows where either is null or empty are dropped. If a word has several lemmas, the first alphabetically is kept.
    """
    normalized = entries.select(
        *(F.lower(F.trim(name)).alias(name) for name in ("word", "lemma"))
    )
    return (
        normalized.filter("word != '' AND lemma != ''")
        .groupBy("word")
        .agg(F.min("lemma").alias("lemma"))
    )


def learn_lemmas(tokenized: DataFrame) -> DataFrame:
    """Learn a ``word`` to ``lemma`` dictionary from a corpus's ``tokens``.

    Inflection rules generate candidates, which are checked against corpus frequencies: 'hoping' maps to 'hope' and
    'opening' to 'open' because those lemmas occur in the corpus. Without such evidence, only unambiguous rules apply.
    """
    word, lemma = F.col("word"), F.col("lemma")
    vocab = tokenized.select(F.explode("tokens").alias("word")).groupBy(word).count()
    candidates = [
        F.struct(
            F.lit(rule_idx),
            F.regexp_replace(word, pattern, base),
            F.lit(is_unambiguous),
        ).cast(_CANDIDATE_TYPE)
        for rule_idx, (pattern, base, is_unambiguous) in enumerate(INFLECTIONS)
    ]
    matches = vocab.select("*", F.inline(F.array(*candidates))).filter(lemma != word)
    is_frequent = F.col("lemma_count") * MAX_RARITY >= F.col("count")
    rank = F.when(is_frequent, F.col("rule")).when(
        F.col("settled"), F.col("rule") + len(INFLECTIONS)
    )
    ranked = matches.join(vocab.toDF("lemma", "lemma_count"), "lemma", "left").select(
        word, lemma, rank.alias("rank")
    )

    lookup = {
        form: base for base, forms in IRREGULAR_FORMS.items() for form in forms
    } | {w: w for w in UNINFLECTED}
    overrides = tokenized.sparkSession.createDataFrame(
        pa.table({"word": list(lookup), "lemma": list(lookup.values())})
    )
    entries = ranked.dropna().unionByName(overrides.withColumn("rank", F.lit(-1)))
    return entries.groupBy(word).agg(F.min_by(lemma, "rank").alias("lemma"))


def lemmatize_with_dictionary(tokenized: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map ``tokens`` to ``lemmas`` per ``row_id``, preserving order. Out-of-vocabulary words are left unchanged."""
    words = tokenized.select(
        "row_id", F.posexplode_outer("tokens").alias("position", "word")
    )
    joined = words.join(prepare_lookup(dictionary), "word", "left")
    entry = F.when(
        F.col("word").isNotNull(),
        F.struct("position", F.coalesce("lemma", "word").alias("lemma")),
    )
    return joined.groupBy("row_id").agg(
        F.sort_array(F.collect_list(entry))["lemma"].alias("lemmas")
    )
