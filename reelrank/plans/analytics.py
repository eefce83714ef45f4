"""Experiment and trajectory analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import experiments as X
from ..operators import trajectories as G
from ..session import job_dir
from ..sources.tables import read_table


def _runs_goals(spark: SparkSession, root: str):
    return read_table(spark, root, "experiment_runs"), read_table(spark, root, "goals")


def _quarantine(spark: SparkSession, scored: X.ScoredRuns, name: str) -> DataFrame:
    """Write the runs of unknown goals aside and return the scored runs."""
    scored.quarantined.write.mode("errorifexists").parquet(f"{job_dir(spark, name)}/quarantine")
    return scored.scored


def experiment_reward(spark: SparkSession, root: str) -> DataFrame:
    """Total reward and constraint violations of every run of a known goal; unknown goals quarantined."""
    return _quarantine(spark, X.experiment_reward(*_runs_goals(spark, root)), "experiment-reward")


def rollout_gate(spark: SparkSession, root: str) -> DataFrame:
    """Rollout stage and canary ratio of every run of a known goal; unknown goals quarantined."""
    return _quarantine(spark, X.rollout_gate(*_runs_goals(spark, root)), "rollout-gate")


def best_experiment(spark: SparkSession, root: str) -> DataFrame:
    """The best run of every goal; unknown goals quarantined."""
    runs, goals = _runs_goals(spark, root)
    _quarantine(spark, X.score_runs(runs, goals), "best-experiment")
    return X.best_experiment(runs, goals)


def plan_next_action(spark: SparkSession, root: str) -> DataFrame:
    """The planner's next action for every run; unknown goals quarantined."""
    runs, goals = _runs_goals(spark, root)
    _quarantine(spark, X.score_runs(runs, goals), "plan-next-action")
    return X.plan_next_action(runs, goals)


def trajectory_advantages(spark: SparkSession, root: str) -> DataFrame:
    """Advantage estimates of every logged step."""
    return G.trajectory_advantages(read_table(spark, root, "agent_steps"))


def swarm_advantages(spark: SparkSession, root: str) -> DataFrame:
    """Advantage estimates over each swarm's per-step means."""
    return G.swarm_advantages(read_table(spark, root, "agent_steps"))


def trajectory_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return and advantage summary per swarm."""
    return G.trajectory_metrics(read_table(spark, root, "agent_steps"))


def shaped_reward(spark: SparkSession, root: str) -> DataFrame:
    """Annealed shaped reward per training round."""
    return G.shaped_reward(read_table(spark, root, "swarm_rounds"))


def critical_steps(spark: SparkSession, root: str) -> DataFrame:
    """Critical path length per swarm run."""
    return G.critical_steps(read_table(spark, root, "swarm_rounds"))
