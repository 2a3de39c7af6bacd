"""Document fingerprints based on consistent weighted sampling (Ioffe, 2010), in native Spark expressions.

The probability that two fingerprints match in a given sample equals the generalised Jaccard similarity of the
texts: the sum of the per-word minimum weights divided by the sum of the maximum weights. A word that occurs n times
has weight 1 + ln n, so frequent words count for more without dominating.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.corpus import with_row_key, split_lowercase_words

SAMPLES = 64
_SAMPLE_BYTES = 4
# The minimum rank is exponentially distributed, with the total weight as its rate. It exceeds this cutoff divided by
# the number of terms with probability below 4e-11, which is lower than that of a hash collision between two samples.
_RANK_PRUNING_CUTOFF = 24


def fingerprints(docs: DataFrame, n_samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Return each document's `doc_id` and a `fingerprint` with eight hex digits per sample.

    The fingerprint is computed from the full text alone. Null, empty and blank texts share a fingerprint distinct
    from all others. Every row is returned, including those with null or duplicate ids. Other columns are ignored.
    """
    texts = with_row_key(docs.select("doc_id", "text")).select("row", "doc.*")
    return fingerprint_texts(texts, ["row", "doc_id"], n_samples, seed).drop("row")


def fingerprint_texts(
    texts: DataFrame, keys: Sequence[str], n_samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Return the `keys` and the `fingerprint` of each row's `text`. The `keys` must uniquely identify a row.

    Words are counted within each row and aggregated map-side, so only one row per text is shuffled.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    tokenized = texts.select(*keys, F.sort_array(split_lowercase_words())).toDF(
        *key_aliases, "words"
    )
    words = tokenized.withColumn(
        "words", F.expr("if(size(words) = 0, array(''), words)")
    )
    is_boundary = "place -> NOT get(words, place - 1) <=> get(words, place)"
    run_boundaries = words.withColumn(
        "edges", F.expr(f"filter(sequence(0, size(words)), {is_boundary})")
    )
    runs = run_boundaries.selectExpr(
        "*", "posexplode(slice(edges, 2, size(edges))) AS (run, run_end)"
    )
    terms = runs.selectExpr(
        *key_aliases,
        "xxhash64(words[run_end - 1]) AS term",
        "1 + ln(run_end - edges[run]) AS weight",
        f"{_RANK_PRUNING_CUTOFF}D / (size(edges) - 1) AS hopeless",
    )

    rng = random.Random(seed)
    sample_cols = [f"sample_{index}" for index in range(n_samples)]
    min_ranks = terms.groupBy(key_aliases).agg(
        *[F.expr(f"min({_sample_rank_sql(rng)}) AS {name}") for name in sample_cols]
    )
    hex_sql = ", ".join(
        f"lpad(hex(shiftrightunsigned(xxhash64({name}), 32)), 8, '0')"
        for name in sample_cols
    )
    return min_ranks.selectExpr(*key_aliases, f"lower(concat({hex_sql}))").toDF(
        *keys, "fingerprint"
    )


def estimate_similarity(
    left: Column | str, right: Column | str, n_samples: int = SAMPLES
) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    sample_regex = F.lit(f".{{{2 * _SAMPLE_BYTES}}}")
    left_samples, right_samples = (
        F.regexp_extract_all(fingerprint, sample_regex, 0)
        for fingerprint in (left, right)
    )
    return (
        F.array_size(
            F.array_remove(
                F.zip_with(left_samples, right_samples, lambda a, b: a == b), False
            )
        )
        / n_samples
    )


def _sample_rank_sql(rng: random.Random) -> str:
    """Build the SQL that ranks a `term` and its `weight` for one sample. The minimum rank identifies the draw.

    With r and c from Gamma(2, 1) and a uniform b, a weight is quantized to step t = floor(ln(weight) / r + b), and
    its rank is c * exp(-r * (t + 1 - b)). Four uniform draws give r = -ln(u v), b = -ln(u) / r and c = -ln(x y),
    which are independent. The rank is then c * v * (u v) ** t, and t is 0 whenever weight * v is below 1.
    Logarithms are expensive, so they are skipped when a lower bound reaches the cutoff in the `hopeless` column.
    """
    (u, v), (x, y) = _uniform_pair_sql(rng), _uniform_pair_sql(rng)
    step = f"floor(ln({u} / weight) / ln({u} * {v}))"
    rank = f"-ln({x} * {y}) * {v} * if(weight * {v} < 1, 1D, pow({u} * {v}, {step}))"
    lower_bound = f"(1 - {x} * {y}) * {v} * if(weight * {v} < 1, 1D, {u} / weight)"
    # The outer conditional keeps each sample's draws local to it. Otherwise Spark hoists the draws of all samples
    # into one generated method, which is too large for the JVM to compile.
    return f"if(weight > 0, if({lower_bound} < hopeless, {rank}, NULL), NULL)"


def _uniform_pair_sql(rng: random.Random) -> list[str]:
    hash_sql = f"xxhash64(term ^ {rng.getrandbits(63)}L)"
    halves = [f"shiftrightunsigned({hash_sql}, 32)", f"({hash_sql} & {(1 << 32) - 1}L)"]
    return [f"(({half} + 0.5D) * {2.0**-32!r}D)" for half in halves]
