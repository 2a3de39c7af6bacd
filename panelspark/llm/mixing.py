"""Resample a corpus to target domain weights with soft domain membership, in native Spark expressions.

A document of n tokens sampled at rate r contributes r * n * p tokens to a domain in which its posterior is p. The
rates are fitted by projected gradient descent on the squared error between those totals and the targets. Each step
is one aggregation over a narrow table, and only one value per domain is collected to the driver.
"""

import logging
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.corpus import with_row_key, uniform
from panelspark.llm.domains import DomainModel
from panelspark.sinks.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# The fit has converged when the token-weighted RMS change in the rates is within this fraction of the mean rate.
_TOLERANCE = 1e-5
_STEPS_PER_CHECKPOINT = 6


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens` (words), domain `membership`, sampling `rate` and sampled `copies`.

    Rates lie between 0 and `max_rate`. If `total_tokens` is omitted, the mix is as large as `max_rate` allows, up to
    the corpus size. Infeasible targets are approximated by least squares. A domain without a weight has a target of
    0. Weights for domains missing from the model or the corpus are ignored; if none remain, all documents get the
    same rate. A null or empty text has no tokens, and its rate is based on the priors. Rows with null or duplicate
    ids are sampled independently. Other columns are ignored.
    """
    return _compute_rates(
        with_row_key(docs.select("doc_id", "text")),
        model,
        weights,
        total_tokens,
        max_rate,
        seed,
    ).drop("row")


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each row with all its columns `copies` times (see `compute_mixing_rates`)."""
    keyed_docs = with_row_key(docs)
    sampled = (
        _compute_rates(keyed_docs, model, weights, total_tokens, max_rate, seed)
        .filter("copies > 0")
        .select("row", "copies")
    )
    return (
        keyed_docs.join(sampled, "row")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def _compute_rates(
    keyed_docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
    seed: int,
) -> DataFrame:
    if min(*weights.values(), total_tokens or 0, max_rate) < 0:
        raise ValueError("Weights, token totals and rates cannot be negative.")
    domains = list(model.priors)
    with scratch_scope(keyed_docs.sparkSession) as keep:
        posteriors = materialize(
            model.posteriors(
                keyed_docs.select("row", "doc.doc_id", "doc.text"), "row", "doc_id"
            )
        )
        *domain_tokens, corpus_tokens = _weighted_token_sums(
            posteriors, [*[f"posterior[{index}]" for index in range(len(domains))], "1"]
        )
        effective_weights = [
            weights.get(domain, 0) if tokens else 0
            for domain, tokens in zip(domains, domain_tokens)
        ]
        if any(effective_weights):
            shares = [weight / sum(effective_weights) for weight in effective_weights]
            if total_tokens is None:
                total_tokens = min(
                    corpus_tokens,
                    *[
                        max_rate * tokens / share
                        for tokens, share in zip(domain_tokens, shares)
                        if share
                    ],
                )
            rates = _fit_rates(
                posteriors,
                domain_tokens,
                [share * total_tokens for share in shares],
                max_rate,
            )
        else:
            log.warning(
                "The corpus has none of the domains %s, so all its documents get one rate.",
                list(weights),
            )
            rate = (
                1.0
                if total_tokens is None or not corpus_tokens
                else total_tokens / corpus_tokens
            )
            rates = posteriors.withColumn("rate", F.lit(float(min(rate, max_rate))))
        domain_names = F.array(*map(F.lit, domains)).cast("array<string>")
        copies = F.floor(F.col("rate") + uniform(F.xxhash64("row", F.lit(seed)))).cast(
            "int"
        )
        membership = F.map_from_arrays(domain_names, "posterior").alias("membership")
        return keep(
            rates.select(
                "row", "doc_id", "n_tokens", membership, "rate", copies.alias("copies")
            )
        )


def _fit_rates(
    posteriors: DataFrame,
    domain_tokens: list[float],
    targets: list[float],
    max_rate: float,
) -> DataFrame:
    """Fit each document's sampling `rate` by projected gradient descent with Nesterov momentum.

    Each domain's residual is normalized by its available tokens, and each document's gradient by its token count.
    This bounds the curvature by 1, so a unit step size converges, and one-hot memberships need only one step.
    """
    mean_rate = float(min(sum(targets) / sum(domain_tokens), max_rate))
    state = posteriors.withColumns(
        {
            "rate": F.lit(mean_rate),
            "ahead": F.lit(mean_rate),
            "moved": F.lit(1.0 + max_rate),
        }
    )
    for step in count():
        domain_exprs = [
            f"ahead * posterior[{index}]" for index in range(len(domain_tokens))
        ]
        *expected, squared_change = _weighted_token_sums(
            state, [*domain_exprs, "moved * moved"]
        )
        if squared_change <= sum(domain_tokens) * (_TOLERANCE * mean_rate) ** 2:
            log.info(
                "After %d steps the mix expects %s tokens for the targets %s.",
                step,
                expected,
                targets,
            )
            return state
        residuals = [
            (current - target) / tokens if tokens else 0.0
            for current, target, tokens in zip(expected, targets, domain_tokens)
        ]
        gradient = " + ".join(
            f"posterior[{index}] * {residual!r}D"
            for index, residual in enumerate(residuals)
        )
        updated = state.withColumn(
            "next",
            F.least(F.expr(f"greatest(ahead - ({gradient}), 0)"), F.lit(max_rate)),
        )
        state = updated.selectExpr(
            *posteriors.columns,
            "next AS rate",
            f"next + {step / (step + 3)!r}D * (next - rate) AS ahead",
            "next - ahead AS moved",
        )
        if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)


def _weighted_token_sums(df: DataFrame, weight_exprs: list[str]) -> list[float]:
    return list(
        df.selectExpr(
            *[f"double(coalesce(sum(n_tokens * {expr}), 0))" for expr in weight_exprs]
        ).first()
    )
