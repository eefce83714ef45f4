-- The run with the highest total reward per goal, earliest on ties.
WITH runs AS (
  SELECT * FROM experiment_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1
), j AS (
  SELECT r.run_id, r.goal_id, r.iteration, r.started_at, r.max_canary_ratio, g.higher_is_better, g.target_delta,
    g.budget_limit, g.latency_limit_ms, list_sort(map_entries(g.guardrails)) AS lim,
    coalesce(r.guardrail_metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS gm,
    coalesce(r.cost_metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS cm,
    coalesce(r.risk_metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS rm,
    coalesce(r.primary_metrics[g.primary_metric], 0.0) AS primary_value
  FROM runs r JOIN goals g USING (goal_id)
), s AS (
  SELECT *, CASE WHEN higher_is_better THEN 1.0 ELSE -1.0 END * (primary_value - target_delta) AS gain,
    coalesce(gm['latency_ms'], 0.0) AS latency,
    list_concat(
      [ 'guardrail:' || e.key FOR e IN lim IF gm[e.key] > e.value ],
      CASE WHEN budget_limit IS NOT NULL AND coalesce(cm['budget'], 0.0) > budget_limit THEN ['budget'] ELSE []::VARCHAR[] END,
      CASE WHEN latency_limit_ms IS NOT NULL AND coalesce(gm['latency_ms'], 0.0) > latency_limit_ms THEN ['latency_ms'] ELSE []::VARCHAR[] END
    ) AS violations,
    coalesce(list_sum([ greatest(gm[e.key] - e.value, 0.0) FOR e IN lim IF gm[e.key] IS NOT NULL AND e.value IS NOT NULL ]), 0.0) AS overflow,
    coalesce(list_sum(map_values(cm)), 0.0) AS cost, coalesce(list_sum(map_values(rm)), 0.0) AS risk
  FROM j
), scored AS (
  SELECT *, gain - overflow - 0.2 * cost - 0.5 * risk AS total_reward,
    CASE WHEN len(violations) > 0 OR gain <= 0 THEN 'reject'
         WHEN latency_limit_ms IS NULL OR latency_limit_ms = 0 OR latency < 0.8 * latency_limit_ms THEN 'canary'
         ELSE 'shadow' END AS stage
  FROM s
)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY goal_id ORDER BY round(total_reward, 9) DESC, iteration, started_at, run_id) AS r,
         count(*) OVER (PARTITION BY goal_id) AS n_runs
  FROM scored
)
SELECT goal_id, run_id, iteration, total_reward, stage, n_runs FROM ranked WHERE r = 1
