"""Calibrate cutoffs with a guaranteed false rejection rate ("Learn then Test", Angelopoulos et al., 2021).

For each stratum, rule and candidate cutoff, the null hypothesis is that the cutoff's false rejection rate exceeds
the rule's budget. The p-value is the exact binomial tail for the number of good holdout documents it rejects;
passing the test is equivalent to the Clopper-Pearson upper bound being within the budget.

Candidates are fixed in advance and tested from lenient to strict until one fails (fixed-sequence testing), which
needs no multiple-testing correction. The significance level is split equally across strata and rules (Bonferroni).
All certified cutoffs are then simultaneously valid, so any of them may be selected using the same labels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    struct,
    when,
)

from txscore.llm.scratch import materialize

# Geometric grid from 1 down to about 0.005, decreasing by 20% per step.
SHARE_CUTOFFS = tuple(0.8**step for step in range(25))


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `signal`, a SQL expression, exceeds a cutoff. A null signal never causes rejection."""

    name: str
    signal: str
    candidates: tuple[float, ...] = SHARE_CUTOFFS

    def value(self) -> Column:
        """Return the signal as a double column."""
        return expr(self.signal).cast("double")


def calibrate_cutoffs(
    holdout: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return the certified `cutoff` with the fewest errors per `stratum` and `rule`. Ties go to the highest cutoff.

    `holdout` must contain independent examples with `stratum`, the boolean `good` and the columns the rules use. Each
    rule gets an equal share of `max_false_rejection`. Stratum and rule pairs with no certified cutoff are omitted.
    The result includes the supporting statistics `n_good`, `good_rejected`, `bad_kept` and `p_value`.
    """
    if not (rules and 0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "rules are needed, a false rejection rate between 0 and 1, and a confidence from 0.5 to 1"
        )
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rule names must differ")
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            rule.value().alias("value"),
            _double_array_literal(rule.candidates).alias("grid"),
        )
        for rule in rules
    )
    trials = holdout.select("stratum", "good", inline(array(*rule_structs))).withColumn(
        "cutoff", explode("grid")
    )
    is_good = col("good")
    is_rejected = coalesce(col("value") > col("cutoff"), lit(False))
    counts = materialize(
        trials.groupBy("stratum", "rule", "cutoff").agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )

    rule_budget = max_false_rejection / len(rules)
    significance_level = (1 - confidence) / max(
        counts.select("stratum", "rule").distinct().count(), 1
    )
    # A stricter cutoff never has a smaller p-value, so filtering by p-value is the same as stopping at the first failure.
    with_p_values = counts.withColumn(
        "p_value", binomial_cdf(col("good_rejected"), col("n_good"), rule_budget)
    )
    cutoff_stats = struct("cutoff", "n_good", "good_rejected", "bad_kept", "p_value")
    sort_key = struct(col("good_rejected") + col("bad_kept"), -col("cutoff"))
    certified = with_p_values.filter(col("p_value") <= significance_level).groupBy(
        "stratum", "rule"
    )
    return certified.agg(min_by(cutoff_stats, sort_key).alias("best")).select(
        "stratum", "rule", "best.*"
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the probability of at most `successes` in `trials`, summed term by term in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * math.log1p(-probability)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    log_cdf = aggregate(
        sequence(lit(1), successes), initial, add_term, lambda acc: acc["total"]
    )
    return exp(when(successes > 0, log_cdf).otherwise(log_prob_zero))


def _double_array_literal(values: Sequence[float]) -> Column:
    return lit(sorted(set(map(float, values)))).cast("array<double>")
