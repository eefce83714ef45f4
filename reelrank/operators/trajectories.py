"""Trajectory analytics over logged reinforcement-learning steps.

Generalised advantage estimation (Schulman et al., 2016) runs backwards over
each trajectory: delta_t = r_t + gamma * v_{t+1} * (1 - done_t) - v_t and
A_t = delta_t + gamma * lambda * (1 - done_t) * A_{t+1}, with A and v zero
after the last row.  Each step is linear in the one behind it, so steps
compose: a trajectory is cut into stretches of bounded length, every stretch is
folded on its own, and what lies behind it enters as one number.  A log of any length
is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAMMA = 0.99
LAMBDA = 0.95
STRETCH_STEPS = 1024


def clean_steps(steps: DataFrame) -> DataFrame:
    """One row per (traj_id, step); exact repeats count once; a null value is 0."""
    return steps.dropDuplicates(["traj_id", "step"]).select(
        "swarm_id", "traj_id", "step", "reward", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"), "done"
    )


def _stretch() -> Column:
    return F.floor(F.col("step") / STRETCH_STEPS)


def _add_advantages(rows: DataFrame, key: str, gamma: float, lam: float) -> DataFrame:
    """Add ``advantage`` to (key, stretch, step, reward, value, done, ...), one row per key and step."""
    inner = [c for c in rows.columns if c not in (key, "stretch", "step")]
    listed = rows.groupBy(key, "stretch").agg(F.sort_array(F.collect_list(F.struct("step", *inner)), asc=False).alias("steps"))

    def back(behind: Column, s: Column) -> Column:
        open_ = 1.0 - s["done"].cast("double")
        advantage = s["reward"] + gamma * behind["value"] * open_ - s["value"] + gamma * open_ * lam * behind["advantage"]
        share = open_ * F.when(F.size(behind["solved"]) == 0, 1.0).otherwise(gamma * lam * behind["share"])
        solved = F.concat(behind["solved"], F.array(F.struct(advantage.alias("advantage"), share.alias("share"))))
        return F.struct(advantage.alias("advantage"), s["value"].alias("value"), share.alias("share"), solved.alias("solved"))

    # ``share``: how much of what lies behind the stretch reaches a row
    state = "struct<advantage: double, value: double, share: double, solved: array<struct<advantage: double, share: double>>>"
    start = F.struct(F.lit(0.0).alias("advantage"), F.lit(0.0).alias("value"), F.lit(1.0).alias("share"), F.array().alias("solved")).cast(state)
    folded = listed.withColumn("f", F.aggregate("steps", start, back))
    carried = folded.join(_carried(folded.select(key, "stretch", "f.advantage", "f.value", "f.share"), key, gamma, lam), [key, "stretch"], "left")
    whole = F.zip_with("steps", "f.solved", lambda s, f: F.struct(s.alias("s"), (f["advantage"] + f["share"] * F.coalesce("carry", F.lit(0.0))).alias("advantage")))
    return carried.select(key, F.inline(whole)).select(key, "s.*", "advantage")


def _carried(stretches: DataFrame, key: str, gamma: float, lam: float) -> DataFrame:
    """(key, stretch, carry): what the rows behind a stretch add to its last row.

    ``stretches`` has the first row's advantage, value and share of each.  Only keys with several take part.
    """
    listed = stretches.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("stretch", "advantage", "value", "share")), asc=False).alias("s"))

    def back(behind: Column, s: Column) -> Column:
        carry = gamma * s["value"] + gamma * lam * (s["advantage"] + s["share"] * behind["carry"])
        known = F.concat(behind["known"], F.array(F.struct(s["stretch"].alias("stretch"), behind["carry"].alias("carry"))))
        return F.struct(carry.alias("carry"), known.alias("known"))

    state = "struct<carry: double, known: array<struct<stretch: bigint, carry: double>>>"
    start = F.struct(F.lit(0.0).alias("carry"), F.array().alias("known")).cast(state)
    return listed.where(F.size("s") > 1).select(key, F.inline(F.aggregate("s", start, back)["known"]))


def trajectory_advantages(steps: DataFrame, gamma: float = GAMMA, lam: float = LAMBDA) -> DataFrame:
    """Advantage of every (traj_id, step) of every trajectory."""
    # one shuffle serves the removal of repeats and the lists of steps
    rows = steps.withColumn("stretch", _stretch()).repartition("traj_id", "stretch").dropDuplicates(["traj_id", "stretch", "step"])
    rows = rows.select("swarm_id", "traj_id", "stretch", "step", "reward", F.coalesce("value", F.lit(0.0)).alias("value"), "done")
    return _add_advantages(rows, "traj_id", gamma, lam).select("swarm_id", "traj_id", "step", "advantage")


def swarm_steps(steps: DataFrame, reward_agg: str = "mean", value_agg: str = "mean") -> DataFrame:
    """Per (swarm_id, step): mean (or sum) of reward and value across trajectories, done if any is done."""
    pick = {"mean": F.avg, "sum": F.sum}
    if reward_agg not in pick or value_agg not in pick:
        raise ValueError("reward_agg and value_agg must be 'mean' or 'sum'")
    return clean_steps(steps).groupBy("swarm_id", "step").agg(
        pick[reward_agg]("reward").alias("reward"), pick[value_agg]("value").alias("value"), F.bool_or("done").alias("done")
    )


def swarm_advantages(steps: DataFrame, gamma: float = GAMMA, lam: float = LAMBDA,
                     reward_agg: str = "mean", value_agg: str = "mean") -> DataFrame:
    """The advantage recursion over each swarm's per-step mean (or summed) reward and value."""
    rows = swarm_steps(steps, reward_agg, value_agg).withColumn("stretch", _stretch())
    return _add_advantages(rows, "swarm_id", gamma, lam).select("swarm_id", "step", "reward", "value", "done", "advantage")


def trajectory_metrics(steps: DataFrame, gamma: float = GAMMA, lam: float = LAMBDA) -> DataFrame:
    """Per swarm: trajectory count, mean/max/min return, swarm return and mean swarm advantage."""
    returns = clean_steps(steps).groupBy("swarm_id", "traj_id").agg(F.sum("reward").alias("ret"))
    per_swarm = returns.groupBy("swarm_id").agg(
        F.count(F.lit(1)).alias("n_trajectories"),
        F.avg("ret").alias("mean_return"),
        F.max("ret").alias("max_return"),
        F.min("ret").alias("min_return"),
    )
    adv = swarm_advantages(steps, gamma, lam).groupBy("swarm_id").agg(
        F.sum("reward").alias("swarm_return"), F.avg("advantage").alias("swarm_advantage_mean")
    )
    return per_swarm.join(adv, "swarm_id")


# both reward coefficients start at 1 and are multiplied by this factor once per round
ANNEAL_FACTOR = 0.9


def shaped_reward(rounds: DataFrame, factor: float = ANNEAL_FACTOR, start: float = 1.0) -> DataFrame:
    """Per (run_id, round_no): annealed coefficient and parallel + finish bonus + performance reward."""
    r = rounds.dropDuplicates(["run_id", "round_no"])
    lam = F.greatest(F.lit(0.0), F.lit(start) * F.pow(F.lit(factor), F.col("round_no").cast("double")))
    return r.select(
        "run_id",
        "round_no",
        lam.alias("lambda"),
        (lam * F.col("parallel_reward") + lam * F.col("finish_reward") + F.col("performance_reward")).alias(
            "total_reward"
        ),
    )


def critical_steps(rounds: DataFrame) -> DataFrame:
    """Per run: rounds and the sum over rounds of main steps plus the longest sub-agent."""
    longest = F.coalesce(F.array_max("subagent_steps"), F.lit(0))
    return rounds.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.sum((F.col("main_steps") + longest).cast("bigint")).alias("critical_steps"),
    )
