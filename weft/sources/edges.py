"""Readers for edge, node and rank lines.

Every reader has a file form (``read_*``, taking a path) and a line form
(``parse_*``, taking a DataFrame with a ``line`` column whose other columns,
such as ``file`` and ``line_no``, are carried through).  Validation is a
filter condition, so a failing read raises inside the executors on the
first bad row it meets however the result is later projected or counted
(a check inside a projection could be pruned away), and the good path stays
in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.fields import field, has_second_field, is_two_field_line, parse_long, require, strip_control
from weft.sources.text import read_lines

ON_BAD = ("fail", "drop", "null")
TARGETS = ("required", "optional", "ignored")


def _check(on_bad: str) -> None:
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}, got {on_bad!r}")


def _line_message(prefix: str, line: str) -> F.Column:
    return F.concat(F.lit(prefix), F.substring(F.col(line), 1, 200))


def parse_int_edges(lines: DataFrame, on_bad: str = "fail", line: str = "line",
                    target: str = "required") -> DataFrame:
    """Integer ``src, dst`` from the first two comma-separated fields.

    A field is numeric when, with characters of code U+0020 or below around
    it removed, it is an optional sign and ASCII digits within 64 bits.
    Further fields are ignored.  ``on_bad``: ``'fail'`` raises on the first
    line with fewer than two numeric leading fields, ``'drop'`` drops such
    lines, and ``'null'`` keeps them with ``good = false`` and null ids.

    ``target='optional'`` also accepts lines whose second field is absent or
    empty, as a null ``dst``; ``'ignored'`` reads the first field only.
    """
    _check(on_bad)
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}, got {target!r}")
    keep = [c for c in lines.columns if c != line]
    src = parse_long(field(line, 0))
    second = field(line, 1)
    dst = F.lit(None).cast("bigint") if target == "ignored" else parse_long(second)
    good = src.isNotNull()
    if target == "required":
        good = good & dst.isNotNull()
    elif target == "optional":
        good = good & (dst.isNotNull() | (F.coalesce(strip_control(second), F.lit("")) == ""))
    if on_bad == "fail":
        msg = _line_message("malformed edge line: ", line)
        return lines.where(require(good, msg)).select(*keep, src.alias("src"), dst.alias("dst"))
    parsed = lines.select(*keep, good.alias("good"), src.alias("src"), dst.alias("dst"), F.col(line))
    if on_bad == "drop":
        return parsed.where("good").select(*keep, "src", "dst")
    return parsed.select(*keep, "good", F.when(F.col("good"), F.col("src")).alias("src"),
                         F.when(F.col("good"), F.col("dst")).alias("dst"), F.col(line))


def parse_string_edges(lines: DataFrame, on_bad: str = "fail", line: str = "line") -> DataFrame:
    """Untrimmed text ``src, dst`` from the first two fields of each line.

    ``on_bad='fail'`` raises on the first line without a second field; commas
    at a line's end are ignored, and so are further fields.  ``'drop'`` keeps
    only lines of exactly two fields (a first field without commas, a comma, a
    non-empty second field, then only commas), and ``'null'`` keeps the others
    with ``good = false``."""
    _check(on_bad)
    keep = [c for c in lines.columns if c != line]
    ok = is_two_field_line(line)
    src = field(line, 0)
    dst = field(line, 1)
    if on_bad == "fail":
        msg = _line_message("edge line without a second field: ", line)
        return lines.where(require(has_second_field(line), msg)).select(*keep, src.alias("src"), dst.alias("dst"))
    if on_bad == "drop":
        return lines.where(ok).select(*keep, src.alias("src"), dst.alias("dst"))
    return lines.select(*keep, ok.alias("good"), F.when(ok, src).alias("src"),
                        F.when(ok, dst).alias("dst"), F.col(line))


def read_edges(spark: SparkSession, path: str, id_type: str = "long", on_bad: str = "fail",
               infer: bool = False) -> DataFrame:
    """Headerless edge files as ``src, dst``.

    ``id_type='long'`` parses integers; ``'string'`` keeps the untrimmed
    text.  ``infer=True`` reads them as CSV with inferred column types (an
    extra pass over the data; prefer the explicit forms); further fields
    are ignored.
    """
    if infer:
        table = spark.read.csv(path, inferSchema=True)
        if not table.columns:  # files without any line have no columns
            return spark.createDataFrame([], "src bigint, dst bigint")
        return table.select(*[F.col(c).alias(n) for c, n in zip(table.columns, ("src", "dst"))])
    lines = read_lines(spark, path)
    if id_type == "long":
        return parse_int_edges(lines, on_bad)
    if id_type == "string":
        return parse_string_edges(lines, on_bad)
    raise ValueError(f"id_type must be 'long' or 'string', got {id_type!r}")


def parse_nodes(lines: DataFrame, id_type: str = "long", line: str = "line") -> DataFrame:
    """One id per line; with ``id_type='long'`` a line that is not an integer
    fails the read."""
    if id_type == "string":
        return lines.select(F.col(line).alias("id"))
    value = F.col(line).try_cast("bigint")
    msg = _line_message("node line is not an integer: ", line)
    return lines.where(require(value.isNotNull(), msg)).select(value.alias("id"))


def read_nodes(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    return parse_nodes(read_lines(spark, path), id_type)


def parse_ranks(lines: DataFrame, line: str = "line") -> DataFrame:
    """``id,rank`` lines as ``id bigint, rank double``; a line without two
    fields or with a non-numeric field fails the read."""
    fields = F.split(F.col(line), ",", -1)
    ident = F.get(fields, 0).try_cast("bigint")
    rank = F.get(fields, 1).try_cast("double")
    ok = (F.size(fields) == 2) & ident.isNotNull() & rank.isNotNull()
    msg = _line_message("malformed rank line: ", line)
    return lines.where(require(ok, msg)).select(ident.alias("id"), rank.alias("rank"))


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    return parse_ranks(read_lines(spark, path))
