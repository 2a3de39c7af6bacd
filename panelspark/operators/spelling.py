"""Fuzzy matching of names within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.sql import quoted


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose names are at most one insertion, deletion or substitution apart, and add `distance`.

    Each name is expanded into patterns with one wildcard substituted or inserted. Two names are within one edit
    if and only if they share a pattern, so an equi-join finds every match without comparing non-matching
    names. Names should be unique on each side.
    """
    # Exploding into patterns makes each side many times its stored size, so neither must be broadcast.
    matches = _with_wildcard_patterns(left, left_col).join(
        _with_wildcard_patterns(right, right_col).hint("merge"), "pattern"
    )
    pairs = matches.drop("pattern").distinct()
    return pairs.withColumn("distance", F.levenshtein(left_col, right_col, 1)).filter(
        "distance >= 0"
    )


def _with_wildcard_patterns(df: DataFrame, name_col: str) -> DataFrame:
    quoted_col = quoted(name_col)
    # Even positions insert the wildcard between characters; odd positions replace a character.
    exploded = df.withColumn(
        "place", F.expr(f"explode(sequence(0, 2 * length({quoted_col})))")
    )
    pattern = F.expr(
        f"xxhash64(left({quoted_col}, place >> 1), substr({quoted_col}, ((place + 1) >> 1) + 1))"
    )
    return exploded.withColumn("pattern", pattern).drop("place")
