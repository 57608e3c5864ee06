"""Relevance rules as column expressions.

Two scores exist.  The weighted score decides which fetched works are kept
and in what order; the stored flag (0.5 or 0) is what the papers table
carries.  Both are built from higher-order array functions so they stay
inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weighted relevance rules: name tests on lower-cased names, and their weights.
AI_PHRASE = "artificial intelligence"
KEYWORD_EXACT_AI = "ai"
KEYWORD_ML_TERMS = (
    "machine learning",
    "deep learning",
    "neural network",
    "computer vision",
    "natural language",
    "reinforcement learning",
)
CONCEPT_ML_TERMS = ("machine learning", "deep learning", "neural network")
COMPUTER_SCIENCE = "computer science"
AI_WEIGHT = 2.0
ML_WEIGHT = 1.5
PRIMARY_TOPIC_AI_SCORE = 0.9
PRIMARY_TOPIC_CS_SCORE = 0.5
TOPIC_AI_WEIGHT = 0.8
TOPIC_CS_WEIGHT = 0.4

# Field test of the in-field flag: substrings of a lower-cased field or subfield name.
FIELD_TERMS = ("artificial intelligence", "ai")

# Terms of the stored relevance flag, matched as plain substrings of lower-cased names.
STORED_FLAG_TERMS = (
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "neural network",
    "ai",
    "ml",
    "dl",
)
STORED_FLAG_SCORE = 0.5


@dataclass(frozen=True)
class RelevanceRules:
    """Parameters of the weighted score and the field flag."""

    ai_phrase: str = AI_PHRASE
    keyword_exact_ai: str = KEYWORD_EXACT_AI
    keyword_ml_terms: tuple = KEYWORD_ML_TERMS
    concept_ml_terms: tuple = CONCEPT_ML_TERMS
    computer_science: str = COMPUTER_SCIENCE
    ai_weight: float = AI_WEIGHT
    ml_weight: float = ML_WEIGHT
    primary_topic_ai: float = PRIMARY_TOPIC_AI_SCORE
    primary_topic_cs: float = PRIMARY_TOPIC_CS_SCORE
    topic_ai_weight: float = TOPIC_AI_WEIGHT
    topic_cs_weight: float = TOPIC_CS_WEIGHT
    field_terms: tuple = FIELD_TERMS
    stored_flag_terms: tuple = STORED_FLAG_TERMS
    whole_word: bool = False
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = RelevanceRules()


def _contains_any(name: Column, terms) -> Column:
    cond = None
    for t in terms:
        c = name.contains(t)
        cond = c if cond is None else (cond | c)
    return cond


def _empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.array())


def relevance_score(rules: RelevanceRules = DEFAULT_RULES) -> Column:
    """Largest weighted evidence of keywords, concepts and topics, clipped to [0, 1]."""
    r = rules

    def keyword(k):
        n = F.lower(k["display_name"])
        s = F.coalesce(k["score"], F.lit(0.0))
        return (F.when(n.contains(r.ai_phrase) | (n == r.keyword_exact_ai), s * r.ai_weight)
                .when(_contains_any(n, r.keyword_ml_terms), s * r.ml_weight))

    def concept(c):
        n = F.lower(c["display_name"])
        s = F.coalesce(c["score"], F.lit(0.0))
        return (F.when(n.contains(r.ai_phrase), s * r.ai_weight)
                .when(_contains_any(n, r.concept_ml_terms), s * r.ml_weight))

    def topic(t):
        fld = F.lower(t["field"]["display_name"])
        sub = F.lower(t["subfield"]["display_name"])
        s = F.coalesce(t["score"], F.lit(0.0))
        return (F.when(fld.contains(r.ai_phrase) | sub.contains(r.ai_phrase), s * r.topic_ai_weight)
                .when(fld.contains(r.computer_science), s * r.topic_cs_weight))

    pt = F.col("primary_topic")
    pfld = F.lower(pt["field"]["display_name"])
    psub = F.lower(pt["subfield"]["display_name"])
    primary = (F.when(pfld.contains(r.ai_phrase) | psub.contains(r.ai_phrase), F.lit(r.primary_topic_ai))
               .when(pfld.contains(r.computer_science), F.lit(r.primary_topic_cs)))

    best = F.greatest(
        F.array_max(F.transform(_empty("keywords"), keyword)),
        F.array_max(F.transform(_empty("concepts"), concept)),
        primary.cast("double"),
        F.array_max(F.transform(_empty("topics"), topic)),
    )
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(best, F.lit(0.0))))


def in_field(rules: RelevanceRules = DEFAULT_RULES) -> Column:
    """True when the primary topic or any topic has an AI field or subfield name."""

    def is_ai(t) -> Column:
        fld = F.lower(t["field"]["display_name"])
        sub = F.lower(t["subfield"]["display_name"])
        return F.coalesce(_contains_any(fld, rules.field_terms), F.lit(False)) | F.coalesce(
            _contains_any(sub, rules.field_terms), F.lit(False))

    return is_ai(F.col("primary_topic")) | F.exists(_empty("topics"), is_ai)


def _term_pattern(terms, whole_word: bool) -> str:
    alts = "|".join(re.escape(t) for t in terms)
    return rf"\b(?:{alts})\b" if whole_word else f"(?:{alts})"


def stored_flag(rules: RelevanceRules = DEFAULT_RULES) -> Column:
    """True when any flag term occurs in the title, a concept name or a keyword name."""
    pat = _term_pattern(rules.stored_flag_terms, rules.whole_word)

    def hit(name: Column) -> Column:
        return F.coalesce(F.lower(name), F.lit("")).rlike(pat)

    return (hit(F.col("title"))
            | F.exists(_empty("concepts"), lambda c: hit(c["display_name"]))
            | F.exists(_empty("keywords"), lambda k: hit(k["display_name"])))


def stored_score(flag: Column) -> Column:
    return F.when(flag, F.lit(STORED_FLAG_SCORE)).otherwise(F.lit(0.0)).cast("decimal(5,4)")
