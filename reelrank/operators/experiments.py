"""Experiment analytics: score measured runs against their goals and decide rollouts.

A run's reward weighs the primary metric's gain over the goal's target against
guardrail overflow, cost and risk.  Hard-constraint violations (a guardrail,
the budget or the latency limit exceeded) send a run to ``reject``; healthy
runs go to ``canary`` when their latency leaves headroom, else ``shadow``.
All of it is column arithmetic over map columns after one join with the goals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round9
from ..functions.scans import best_before

# reward weights of the primary gain, guardrail overflow, cost and risk
PRIMARY_WEIGHT = 1.0
GUARDRAIL_WEIGHT = 1.0
COST_WEIGHT = 0.2
RISK_WEIGHT = 0.5
# canary needs latency below this share of the limit; canary traffic is capped at this ratio
CANARY_LATENCY_SHARE = 0.8
CANARY_RATIO_CAP = 0.1


@dataclass
class ScoredRuns:
    """Runs scored against a known goal, and the runs whose goal is unknown."""

    scored: DataFrame
    quarantined: DataFrame


def _map_sum(m: Column) -> Column:
    return F.aggregate(F.map_values(m), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def score_runs(runs: DataFrame, goals: DataFrame) -> ScoredRuns:
    """One row per run_id with primary_value, sign, total_reward, violations and the gate inputs."""
    runs = runs.dropDuplicates(["run_id"])
    g = goals.select(
        "goal_id", "primary_metric", "higher_is_better", "target_delta", "guardrails", "budget_limit",
        "latency_limit_ms", F.lit(True).alias("_known_goal"),
    )
    joined = runs.join(g, "goal_id", "left")
    quarantined = joined.where(F.col("_known_goal").isNull()).select(*runs.columns).withColumn(
        "reason", F.lit("unknown_goal")
    )
    known = joined.where(F.col("_known_goal"))

    empty = F.create_map().cast("map<string,double>")
    guard = F.coalesce(F.col("guardrail_metrics"), empty)
    cost = F.coalesce(F.col("cost_metrics"), empty)
    risk = F.coalesce(F.col("risk_metrics"), empty)
    limits = F.array_sort(F.map_entries(F.coalesce(F.col("guardrails"), empty)))
    checks = F.transform(
        limits, lambda e: F.struct(e["key"].alias("name"), e["value"].alias("limit"), F.try_element_at(guard, e["key"]).alias("v"))
    )
    guard_flags = F.transform(
        F.filter(checks, lambda c: c["v"].isNotNull() & c["limit"].isNotNull() & (c["v"] > c["limit"])),
        lambda c: F.concat(F.lit("guardrail:"), c["name"]),
    )
    overflow = F.aggregate(
        checks,
        F.lit(0.0),
        lambda acc, c: acc + F.coalesce(F.greatest(c["v"] - c["limit"], F.lit(0.0)), F.lit(0.0)),
    )
    budget = F.coalesce(F.try_element_at(cost, F.lit("budget")), F.lit(0.0))
    latency = F.coalesce(F.try_element_at(guard, F.lit("latency_ms")), F.lit(0.0))
    budget_flag = F.when(F.col("budget_limit").isNotNull() & (budget > F.col("budget_limit")), F.array(F.lit("budget")))
    latency_flag = F.when(
        F.col("latency_limit_ms").isNotNull() & (latency > F.col("latency_limit_ms")), F.array(F.lit("latency_ms"))
    )
    no_flag = F.array().cast("array<string>")
    violations = F.concat(guard_flags, F.coalesce(budget_flag, no_flag), F.coalesce(latency_flag, no_flag))
    primary = F.coalesce(F.try_element_at(F.col("primary_metrics"), F.col("primary_metric")), F.lit(0.0))
    sign = F.when(F.col("higher_is_better"), F.lit(1.0)).otherwise(F.lit(-1.0))
    gain = sign * (primary - F.col("target_delta"))
    total = (
        F.lit(PRIMARY_WEIGHT) * gain
        - F.lit(GUARDRAIL_WEIGHT) * overflow
        - F.lit(COST_WEIGHT) * _map_sum(cost)
        - F.lit(RISK_WEIGHT) * _map_sum(risk)
    )
    scored = known.select(
        "run_id", "goal_id", "iteration", "started_at", "max_canary_ratio", "latency_limit_ms",
        primary.alias("primary_value"), gain.alias("gain"), latency.alias("latency_ms"),
        total.alias("total_reward"), violations.alias("violations"),
    )
    return ScoredRuns(scored, quarantined)


def _with_stage(scored: DataFrame) -> DataFrame:
    limit = F.col("latency_limit_ms")
    headroom = limit.isNull() | (limit == 0) | (F.col("latency_ms") < F.lit(CANARY_LATENCY_SHARE) * limit)
    stage = (
        F.when((F.size("violations") > 0) | (F.col("gain") <= 0), F.lit("reject"))
        .when(headroom, F.lit("canary"))
        .otherwise(F.lit("shadow"))
    )
    ratio = F.when(stage == "canary", F.least(F.lit(CANARY_RATIO_CAP), F.col("max_canary_ratio"))).otherwise(F.lit(0.0))
    return scored.withColumn("stage", stage).withColumn("rollout_ratio", ratio.cast("double"))


def experiment_reward(runs: DataFrame, goals: DataFrame) -> ScoredRuns:
    s = score_runs(runs, goals)
    return ScoredRuns(
        s.scored.select("run_id", "goal_id", "primary_value", "total_reward", "violations"), s.quarantined
    )


def rollout_gate(runs: DataFrame, goals: DataFrame) -> ScoredRuns:
    s = score_runs(runs, goals)
    return ScoredRuns(_with_stage(s.scored).select("run_id", "goal_id", "stage", "rollout_ratio"), s.quarantined)


def _rank_key() -> Column:
    """Greater is better: higher rounded reward, then the earlier run in (iteration, started_at, run_id)."""
    return F.struct(
        round9(F.col("total_reward")).alias("r"),
        (-F.col("iteration")).alias("i"),
        (-F.unix_micros("started_at")).alias("t"),
        (-F.col("run_id")).alias("id"),
    )


def best_experiment(runs: DataFrame, goals: DataFrame) -> DataFrame:
    """Per goal, its best run by total reward (earliest on ties), rejected runs included.

    ``max_by`` is a partial aggregate, so a goal holding most of the runs is
    reduced inside each map task before anything is shuffled.
    """
    gated = _with_stage(score_runs(runs, goals).scored)
    best = gated.groupBy("goal_id").agg(
        F.max_by(F.struct("run_id", "iteration", "total_reward", "stage"), _rank_key()).alias("b"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return best.select(
        "goal_id", F.col("b.run_id").alias("run_id"), F.col("b.iteration").alias("iteration"),
        F.col("b.total_reward").alias("total_reward"), F.col("b.stage").alias("stage"), "n_runs",
    )


def plan_next_action(runs: DataFrame, goals: DataFrame) -> DataFrame:
    """For every run, the action the best earlier run of its goal calls for.

    bootstrap (no earlier run), repair (it violated a constraint), expand (it
    reached shadow or canary) or search_nearby (rejected without violations).
    The running best is kept per iteration and hour and carried on between
    them, so a goal holding most of the runs is still spread over many tasks.
    """
    gated = _with_stage(score_runs(runs, goals).scored)
    f = best_before(
        gated, "goal_id", [F.col("iteration"), F.date_trunc("hour", "started_at")], ["iteration", "started_at", "run_id"], _rank_key(),
        F.struct("run_id", F.size("violations").alias("nv"), "stage"), "p",
    ).select("run_id", "goal_id", "p")
    action = (
        F.when(F.col("p").isNull(), F.lit("bootstrap"))
        .when(F.col("p.nv") > 0, F.lit("repair"))
        .when(F.col("p.stage").isin("shadow", "canary"), F.lit("expand"))
        .otherwise(F.lit("search_nearby"))
    )
    return f.select("run_id", "goal_id", action.alias("action"), F.col("p.run_id").alias("best_prior_run_id"))
