"""A naive Bayes classifier that assigns texts to domains, such as languages or topics, in native Spark expressions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.corpus import sample_labelled_documents, split_lowercase_words
from panelspark.operators.skew import collect_bounded
from panelspark.sinks.scratch import materialize, scratch_scope

# The model stores one value per domain and word hash, so these two limits cap its broadcast size at 32 MiB.
MAX_DOMAINS = 64
_WORD_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """A fitted model: log `priors` by domain, and an `evidence` table of log likelihoods by `word` hash and domain."""

    priors: dict[str, float]
    evidence: DataFrame

    def posteriors(self, texts: DataFrame, *keys: str) -> DataFrame:
        """Return the `keys`, word count (`n_tokens`) and per-domain `posterior` for each row's `text`.

        The `keys` must uniquely identify a row. Words are not independent, so the summed log likelihood of n words
        is divided by sqrt(n). Short and mixed texts are therefore spread over several domains, and a text with no
        known words falls back to the priors.
        """
        words = texts.select(
            *keys, F.explode_outer(split_lowercase_words()).alias("word")
        ).withColumn("word", _word_hash())
        joined = words.join(F.broadcast(self.evidence), "word", "left")
        scores = [
            F.expr(
                f"{prior!r}D + coalesce(sum(evidence[{index}]), 0) / sqrt(greatest(count(word), 1))"
            )
            for index, prior in enumerate(self.priors.values())
        ]
        scored = joined.groupBy(*keys).agg(
            F.count("word").alias("n_tokens"),
            F.array(*scores).cast("array<double>").alias("scores"),
        )
        odds = scored.withColumn(
            "odds", F.expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        posterior_sql = "aggregate(odds, 0D, (total, each) -> total + each, total -> transform(odds, each -> each / total))"
        return odds.select(*keys, "n_tokens", F.expr(posterior_sql).alias("posterior"))


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainModel:
    """Fit a model on at most `max_examples` labelled documents. `labels` maps `doc_id` to `domain`."""
    with scratch_scope(docs.sparkSession) as keep:
        examples = materialize(
            sample_labelled_documents(docs, labels, "domain", max_examples)
        )
        sizes = dict(
            sorted(
                collect_bounded(
                    examples.groupBy("label").count(), MAX_DOMAINS, "domains"
                )
            )
        )
        words = examples.select(
            "label", F.explode(split_lowercase_words()).alias("word")
        )
        word_counts = materialize(
            words.groupBy("label", _word_hash().alias("word")).count()
        )
        word_totals = dict(word_counts.groupBy("label").sum("count").collect())

        # Smooth relative frequencies rather than counts, so that an unseen word is equally likely in every domain.
        epsilon = _SMOOTHING / max(word_totals.values(), default=1)
        count_exprs = {
            domain: F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
            for domain in sizes
        }
        log_probs = [
            F.ln(count / word_totals.get(domain, 1) + epsilon)
            for domain, count in count_exprs.items()
        ]
        evidence = keep(
            word_counts.groupBy("word").agg(
                F.array(*log_probs).cast("array<double>").alias("evidence")
            )
        )
    return DomainModel(
        {
            domain: math.log(size / sum(sizes.values()))
            for domain, size in sizes.items()
        },
        evidence,
    )


def _word_hash() -> Column:
    return F.expr(f"if(word IS NULL, NULL, pmod(xxhash64(word), {_WORD_HASH_BUCKETS}))")
