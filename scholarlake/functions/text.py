"""Title words for search: tokens, stop words and a light English stemmer.

Spark has no Snowball stemmer, so stems come from English suffix rules
applied in turn with regexp_replace: plurals, -ed and -ing with their doubled
consonants and dropped e, y after a consonant, and a final e.  They stay
entirely in JVM expressions; the same rules apply to titles and query terms.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed before stemming (the common Snowball English list).
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did doing "
    "a an the and but if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off over under again further "
    "then once here there when where why how all any both each few more most other some such no nor "
    "not only own same so than too very s t can will just don should now"
).split()

# Suffix rules, applied in order: (pattern, replacement).  "~" marks a word that has lost -ed or -ing.
SUFFIX_RULES = (
    (r"sses$", "ss"),
    (r"^(.{2,})(ies|ied)$", "$1i"),
    (r"^(.{2,}[^su])s$", "$1"),
    (r"^(.*[aeiouy][^aeiouy].*)eed$", "$1ee"),
    (r"^(.*[aeiouy].*[^e]|.*[aiouy])ed$", "$1~"),
    (r"^(.*[aeiouy].*)ing$", "$1~"),
    (r"(at|bl|iz)~$", "$1e"),
    (r"bb~$", "b"),
    (r"dd~$", "d"),
    (r"gg~$", "g"),
    (r"mm~$", "m"),
    (r"nn~$", "n"),
    (r"pp~$", "p"),
    (r"rr~$", "r"),
    (r"tt~$", "t"),
    (r"^([^aeiouy]*[aeiouy][^aeiouywx])~$", "$1e"),
    (r"~$", ""),
    (r"^(.+[^aeiouy])y$", "$1i"),
    (r"^(.{4,})e$", "$1"),
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def stem(word: Column) -> Column:
    for pat, rep in SUFFIX_RULES:
        word = F.regexp_replace(word, pat, rep)
    return word


def title_stems(text: Column) -> Column:
    """Distinct stems of the non-stop words of a text."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    words = F.array_except(tokens, F.array(*[F.lit(w) for w in STOP_WORDS]))
    return F.array_distinct(F.transform(words, stem))
