"""Spelling variants: words one edit apart, and the form each of them is a variant of.

One inserted, deleted or replaced character leaves one half of a word whole,
and one half of the other half too.  So a word is cut into four pieces, of
which three survive: the shorter word of a pair contributes the two disjoint
chunks on either side of each piece, the other word its grams at the places
where such chunks can be, moved by one at most.  Words that share their chunks
are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.store import stored

#: A word is a longest run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """All runs of letters of a text, A-Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def count_words(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of at least that length and number."""
    long = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _piece(size: Column, piece: int) -> tuple[Column, Column]:
    """Where one of the four pieces of a word of that size starts and ends."""
    half = F.floor(size / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return bounds[piece].cast("int"), bounds[piece + 1].cast("int")


def _filed(words: DataFrame, prefix: str, moves: tuple[int, ...]) -> DataFrame:
    """Each word under the chunks around every piece, as of a word that is shorter by one of ``moves``."""

    def chunks(move: int, piece: int) -> Column:
        size = F.length("word") - move
        start, end = _piece(size, piece)
        left, right = F.substr("word", F.lit(1), start), F.substr("word", end + 1 + move)
        return F.struct(size.alias("size"), F.lit(piece).alias("piece"), start.alias("start"), F.concat(left, right).alias("chunks"))

    keys = F.array(*[chunks(move, piece) for move in moves for piece in range(4)])
    return words.select(F.col("word").alias(f"{prefix}_word"), F.col("n").alias(f"{prefix}_n"), F.inline(keys))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words exactly one edit apart, once: ``a_word, a_n, b_word, b_n``.

    ``words`` has distinct, non-null ``word`` of two characters or more and ``n``.
    """
    # Sorted, not broadcast: a small file of words becomes several rows a word here, too many for one process to hold.
    met = _filed(words, "a", (0,)).hint("merge").join(_filed(words, "b", (0, 1)).drop("start"), ["size", "piece", "chunks"])
    # Words of one length are compared in one direction.  A letter inserted between two pieces fits both; the first counts.
    longer = F.length("b_word") > F.col("size")
    earlier = (F.col("piece") > 0) & F.endswith("b_word", F.substr("a_word", F.col("start") + 1))
    once = F.when(longer, ~earlier).otherwise(F.col("a_word") < F.col("b_word"))
    return met.where(once).where(F.levenshtein("a_word", "b_word", 1) == 1).select("a_word", "a_n", "b_word", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for every word that has a ``form``.

    Every round doubles the part of the chain that a step covers.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = after.select("word", "root")
        if after.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """The form that each word is a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct words of two characters or more in ``word`` and
    their number of occurrences in ``n``; other columns are left out, and so are rows that lack either.
    Two words are near if one inserted, deleted or replaced character turns one into the other.
    A word's ``form`` is its near word with the largest ``n`` (of equal ones
    the first in code-point order), if that is at least ``ratio`` times the
    word's own; ``form_n`` is that word's ``n``.  ``root`` is reached by
    following forms to the last, and is the word itself if it has no form.
    An empty table gives no rows.  ``ratio`` is above 1, so that every chain ends.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio}")
    words = stored(words.select("word", F.col("n").cast("bigint").alias("n")).dropna())
    pairs = stored(near_words(words))
    swapped = pairs.select(F.col("b_word").alias("a_word"), F.col("b_n").alias("a_n"), F.col("a_word").alias("b_word"), F.col("a_n").alias("b_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("order"), F.col("b_word").alias("word")))
    near = pairs.unionByName(swapped).groupBy(F.col("a_word").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(near.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.order"))
    follows = F.col("form_n") >= ratio * F.col("n")
    formed = stored(
        judged.select("word", F.when(follows, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("form_n")).alias("form_n"))
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
