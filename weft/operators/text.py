"""Word frequencies over text lines.

Tokenizing is a projection and an ``explode``; counting is a
``groupBy().count()``, whose partial aggregation combines the very skewed
word frequencies on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.tokens import run_lengths, single_space_tokens, whitespace_tokens


def tokens(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per whitespace token (column ``word``), with ``keep`` columns."""
    return lines.select(*keep, F.explode(whitespace_tokens(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Frequency of whitespace-delimited tokens: ``word, n``."""
    return tokens(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_single_space(lines: DataFrame, col: str = "line") -> DataFrame:
    """Frequency of tokens split at single spaces, empty tokens included."""
    return (lines.select(F.explode(single_space_tokens(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_by_file(lines: DataFrame, col: str = "line", file_col: str = "file") -> DataFrame:
    """Token frequency per file: ``file, word, n``."""
    return (tokens(lines, col, keep=(file_col,))
            .groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("n")))


def top_words(lines: DataFrame, k: int = 100, col: str = "line") -> DataFrame:
    """The ``k`` most frequent tokens: ``position, word, n``; ties by word in
    code-point order (Spark compares strings by their UTF-8 bytes)."""
    from weft.operators.common import top_k
    return top_k(word_count(lines, col), k, [F.col("n").desc(), F.col("word").asc()],
                 ["word", "n"])


def next_words(lines: DataFrame, k: int = 5, col: str = "line") -> DataFrame:
    """The ``k`` words that most often follow each word in a line: ``word,
    position, next, n``; ties by the next word in code-point order.

    Pairs are counted before they are shuffled by word, and every task passes
    on only its ``k`` best for a word, so frequent words stay few rows.
    """
    words = lines.select(whitespace_tokens(col).alias("words")).where(F.size("words") > 1)
    before, after = F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)
    pairs = words.select(F.inline(F.arrays_zip(before.alias("word"), after.alias("next"))))
    counts = pairs.groupBy("word", "next").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("word").orderBy(F.col("n").desc(), "next"))
    return counts.withColumn("position", place).where(F.col("position") <= k).select("word", "position", "next", "n")


def term_counts(docs: DataFrame, doc_id: str = "doc_id", col: str = "text") -> DataFrame:
    """How often each word occurs in each document: ``doc_id, word, n``.  Each
    text is counted where it lies, without a shuffle."""
    ordered = docs.where(F.col(col).isNotNull()).select(doc_id, F.sort_array(whitespace_tokens(col)).alias("words"))
    return ordered.select(doc_id, F.inline(run_lengths("words")))


def document_keywords(docs: DataFrame, k: int = 10, rel: float = 1e-9) -> DataFrame:
    """The ``k`` words that set each document apart: ``doc_id, position, word, n,
    score``, where ``score = n * ln(N / d)`` for ``n`` occurrences in the document
    and ``d`` of all ``N`` documents that hold the word.

    Scores within ``rel`` of their neighbour in the order are equal, and the
    word decides.  Texts that are null or hold no word give no row but count
    in ``N``.  Frequencies are combined before they are shuffled; joined back,
    a word of most documents is a hot key only on the side of the documents,
    which adaptive execution splits.  Only words whose group of equal scores
    begins among the first ``k`` are put in order by the word.
    """
    distinct = docs.select(F.explode(F.array_distinct(whitespace_tokens("text"))).alias("word"))
    held_by = distinct.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    scored = (term_counts(docs).join(held_by, "word").crossJoin(F.broadcast(total))
              .select("doc_id", "word", "n", (F.col("n") * F.log(F.col("total") / F.col("d"))).alias("score")))
    best = Window.partitionBy("doc_id").orderBy(F.col("score").desc())
    apart = F.coalesce(F.lag("score").over(best) * (1 - rel) > F.col("score"), F.lit(True))
    begins = F.max(F.when(F.col("apart"), F.col("at"))).over(best.rowsBetween(Window.unboundedPreceding, 0))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("begins", "word"))
    return (scored.withColumn("apart", apart).withColumn("at", F.row_number().over(best)).withColumn("begins", begins)
            .where(F.col("begins") <= k).withColumn("position", place)
            .where(F.col("position") <= k).select("doc_id", "position", "word", "n", "score"))
