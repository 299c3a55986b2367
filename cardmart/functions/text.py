"""Text normalization for comparing inconsistently formatted strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    lower,
    regexp_replace,
    split,
    translate,
    trim,
)

# Accented letters in Spanish and related languages, and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãäçéèêëíìîïñóòôõöúùûü"
_UNACCENTED_CHARS = "aaaaaceeeeiiiinooooouuuu"

# Spanish articles, prepositions and conjunctions, which add no meaning to a label.
STOP_WORDS = (
    "a",
    "al",
    "con",
    "de",
    "del",
    "el",
    "en",
    "la",
    "las",
    "los",
    "o",
    "por",
    "y",
)


def plain_form(text: Column | str) -> Column:
    """Lowercase the text, trim it and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def bare_form(text: Column | str) -> Column:
    """Normalize to lowercase words without accents (composed or decomposed) or punctuation."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED_CHARS, _UNACCENTED_CHARS
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def content_words(text: Column | str) -> Column:
    """Return the distinct words of :func:`bare_form` in order, excluding stop words."""
    return array_except(split(bare_form(text), " "), lit(["", *STOP_WORDS]))
