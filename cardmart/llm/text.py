"""Column expressions for text and word arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def find_all(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. By default, match words separated by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if reused or in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def word_ngrams(words: Column, width: int) -> Column:
    """Return all n-grams of ``width`` consecutive words as space-separated strings."""
    # A lookahead allows overlapping matches and is twice as fast as slicing the array.
    ngram_pattern = " ".join(["[^ ]++"] * width)
    padded_text = concat(lit(" "), array_join(words, " "))
    return regexp_extract_all(padded_text, lit(f" (?=({ngram_pattern}))"), 1)
