"""Writers for unquoted text output.

``write.csv`` would quote empty strings, quotes and separators, so these
writers render each row to one string column and write it with
``write.text``.  All default to ``errorifexists``: an existing output folder
makes the write fail instead of being replaced.

With ``sort_by`` the lines are in order within each file, and from file to file
by file name: rows are dealt to tasks by ranges of the key and sorted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _text(df: DataFrame, line, path: str, mode: str, sort_by: list | None) -> None:
    out = df.orderBy(*sort_by) if sort_by else df
    out.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                    sort_by: list[str] | None = None) -> None:
    """One ``v1<sep>v2...`` line per row, unquoted (tab for counts, comma for
    graphs and ranks).  A null is an empty field.  Doubles are written in a form that parses back to
    the same value."""
    _text(df, F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]), path, mode, sort_by)


def write_formatted(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists",
                    sort_by: list[str] | None = None) -> None:
    """One ``format_string(fmt, *columns)`` line per row, e.g. ``'(%s,%s)'``
    or ``'%s,New Rank: %s'``."""
    _text(df, F.format_string(fmt, *[F.col(c) for c in df.columns]), path, mode, sort_by)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV."""
    df.write.mode(mode).csv(path)
