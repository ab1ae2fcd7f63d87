"""Tokenizer expressions.  Both keep case, punctuation and Unicode form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate whitespace tokens: space, tab, line feed,
# carriage return and form feed.  Vertical tab, no-break space and every other
# character belong to tokens.
WHITESPACE_SEPARATORS = " \t\n\r\f"
_SEPARATOR_RUN = "[ \\t\\n\\r\\f]+"


def whitespace_tokens(line: Column | str) -> Column:
    """Array of maximal runs of characters other than the five separators.

    Never yields an empty token; an empty or all-separator line gives ``[]``.
    """
    parts = F.split(F.col(line) if isinstance(line, str) else line, _SEPARATOR_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def single_space_tokens(line: Column | str) -> Column:
    """Tokens from splitting at every single space (U+0020) only.

    Leading and inner empty tokens are kept as ``''``; trailing empty tokens
    are dropped, so an empty line gives ``['']`` and a line made only of
    spaces gives ``[]``.  ``\\z`` anchors at the true end of the string, so a
    trailing carriage return is kept inside the last token.
    """
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(c.rlike("^ +\\z"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(c, " +\\z", ""), " ", -1)))


def run_lengths(ordered: Column | str) -> Column:
    """``[(word, n), ...]`` for an ascending array of tokens: each distinct token
    and how often it occurs.  Pass a column, not an expression that builds the
    array, which would be evaluated for every element."""
    c = F.col(ordered) if isinstance(ordered, str) else ordered
    places = F.sequence(F.lit(1), F.size(c))
    starts = F.filter(F.when(F.size(c) > 0, places).otherwise(F.array().cast("array<int>")),
                      lambda i: (i == 1) | (F.get(c, i - 1) != F.get(c, i - 2)))
    return F.transform(F.arrays_zip(starts.alias("at"), F.slice(F.concat(starts, F.array(F.size(c) + 1)), 2, F.size(starts)).alias("end")),
                       lambda s: F.struct(F.get(c, s["at"] - 1).alias("word"), (s["end"] - s["at"]).cast("bigint").alias("n")))
