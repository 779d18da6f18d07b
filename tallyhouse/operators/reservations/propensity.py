"""Cancellation propensity model for newly granted tickets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.reservations.audit import HAS_TICKET_KEY
from tallyhouse.operators.reservations.rules import IS_GRANT, IS_RELEASE, TICKET_KEYS
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import checkpoint_dataframe

# Features available at the time a ticket is granted.
_FEATURES = ("hour", "pool_id", "pesel")


def cancel_propensity(
    attempts: DataFrame, cutoff: date, prior_grants: float = 30
) -> DataFrame:
    """Return ``attempt_id, pool_id, probability, cancelled`` for grants on or after ``cutoff``.

    The model is naive Bayes over hour of day, pool and person, trained only on rows logged before
    ``cutoff``. Each feature value's cancellation rate is smoothed towards the base rate with
    ``prior_grants`` pseudo-observations, so rare and unseen values carry little weight.
    ``cancelled`` is the ground-truth label, for evaluating the model.
    """
    before_cutoff = f"attempt_at < TIMESTAMP_NTZ '{cutoff}'"
    grants = checkpoint_dataframe(_label_grants(attempts, before_cutoff))
    training = grants.filter(before_cutoff)
    base_rate = training.selectExpr(
        "(count_if(known_cancelled) + 1) / (count(*) + 2)"
    ).first()[0]
    base_rate_sql = f"{base_rate!r}D"

    scored = grants.filter(f"NOT {before_cutoff}")
    smoothed_rate = f"(count_if(known_cancelled) + {prior_grants} * {base_rate_sql}) / (count(*) + {prior_grants})"
    for feature in _FEATURES:
        evidence = expr(
            f"{_log_odds(smoothed_rate)} - {_log_odds(base_rate_sql)} AS {feature}_evidence"
        )
        weights = checkpoint_dataframe(training.groupBy(feature).agg(evidence))
        scored = lookup_join(scored, weights, [feature], spread_by="attempt_id")

    logit_terms = [
        _log_odds(base_rate_sql),
        *(f"coalesce({feature}_evidence, 0)" for feature in _FEATURES),
    ]
    probability = f"1 / (1 + exp(-({' + '.join(logit_terms)})))"
    return scored.selectExpr(
        "attempt_id", "pool_id", f"{probability} AS probability", "cancelled"
    )


def _label_grants(attempts: DataFrame, before_cutoff: str) -> DataFrame:
    """Label each grant with whether it was later released, at any time and before the cutoff."""
    releases = checkpoint_dataframe(
        attempts.filter(f"{IS_RELEASE} AND {HAS_TICKET_KEY}")
        .groupBy(*TICKET_KEYS)
        .agg(
            expr("max(attempt_id) AS last_release"),
            expr(
                f"max(attempt_id) FILTER (WHERE {before_cutoff}) AS last_known_release"
            ),
        )
    )
    grants = lookup_join(
        attempts.filter(IS_GRANT), releases, TICKET_KEYS, spread_by="attempt_id"
    )
    return grants.selectExpr(
        "attempt_id",
        "attempt_at",
        "hour(attempt_at) AS hour",
        "pool_id",
        "pesel",
        "(last_release > attempt_id) IS TRUE AS cancelled",
        "(last_known_release > attempt_id) IS TRUE AS known_cancelled",
    )


def _log_odds(probability: str) -> str:
    return f"ln(({probability}) / (1 - ({probability})))"
