"""Keyword rules over message text, expressed as built-in Column functions.

Every rule lower-cases the text (NULL read as ``''``) and tests each word as a
substring, so 'Spain' contains 'pain'.  A word counts once however often it
occurs.  Nothing here leaves the JVM: the expressions compile into the
surrounding whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxpulse import lexicons

# Maximal runs of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# Runs of Unicode white space: ASCII controls, separators (Zs, Zl, Zp), NEL and
# the information separators U+001C..U+001F.
WHITESPACE_RUN = r"[\s\p{Z}\u0085\u001c-\u001f]+"


def lowered(text: Column) -> Column:
    """Lower-cased text with NULL read as the empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def words_present(text: Column, words: Sequence[str], lowered_input: bool = False) -> Column:
    """The words occurring in ``text``, in list order; ``[]`` when none.

    With ``lowered_input`` the text is already lower-cased (NULL allowed).
    """
    low = F.coalesce(text, F.lit("")) if lowered_input else lowered(text)
    hits = [F.when(low.contains(w), F.lit(w)) for w in words]
    return F.array_compact(F.array(*hits))


def count_present(text: Column, words: Sequence[str], lowered_input: bool = False) -> Column:
    """How many distinct words of ``words`` occur in ``text``."""
    low = F.coalesce(text, F.lit("")) if lowered_input else lowered(text)
    total = F.lit(0)
    for w in dict.fromkeys(words):
        total = total + F.when(low.contains(w), 1).otherwise(0)
    return total


def any_present(text: Column, words: Sequence[str], lowered_input: bool = False) -> Column:
    """True when at least one word occurs in ``text`` (never NULL)."""
    low = F.coalesce(text, F.lit("")) if lowered_input else lowered(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    return cond


def medical_entities(text: Column, words: Sequence[str] = lexicons.MEDICAL_ENTITIES,
                     lowered_input: bool = False) -> Column:
    """Entity words present in the text, in list order."""
    return words_present(text, words, lowered_input)


def sentiment_score(text: Column,
                    positive: Sequence[str] = lexicons.POSITIVE_WORDS,
                    negative: Sequence[str] = lexicons.NEGATIVE_WORDS,
                    lowered_input: bool = False) -> Column:
    """0.1 x (positive words present - negative words present), in [-1, 1]."""
    raw = (count_present(text, positive, lowered_input)
           - count_present(text, negative, lowered_input)) / F.lit(10.0)
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def urgency_level(text: Column,
                  high: Sequence[str] = lexicons.HIGH_URGENCY_WORDS,
                  medium: Sequence[str] = lexicons.MEDIUM_URGENCY_WORDS,
                  lowered_input: bool = False) -> Column:
    """'high' if any high word occurs, else 'medium' for a medium word, else 'normal'."""
    return (F.when(any_present(text, high, lowered_input), F.lit("high"))
            .when(any_present(text, medium, lowered_input), F.lit("medium"))
            .otherwise(F.lit("normal")))


def product_categories(text: Column,
                       categories: dict[str, Sequence[str]] = lexicons.PRODUCT_CATEGORIES,
                       lowered_input: bool = False) -> Column:
    """Names of the product categories the text mentions; NULL text mentions none.

    Feed it text lower-cased in a preceding projection (``lowered_input``)
    when the result is exploded: generators sit outside whole-stage code,
    where a repeated ``lower`` would be evaluated once per word.
    """
    hits = [F.when(text.isNotNull() & any_present(text, words, lowered_input), F.lit(name))
            for name, words in categories.items()]
    return F.array_compact(F.array(*hits))


def terms(text: Column) -> Column:
    """Lower-cased maximal runs of letters or digits, every occurrence kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def normalized_text(text: Column) -> Column:
    """Lower-cased text with every run of white space made one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(text), WHITESPACE_RUN, " ")
    return F.trim(collapsed)


def code_point_length(text: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(text)
