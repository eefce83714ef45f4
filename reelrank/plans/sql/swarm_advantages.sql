-- Advantages over each swarm's per-step mean reward and value.
WITH RECURSIVE st AS (
  SELECT swarm_id, traj_id, step, reward, coalesce(value, 0.0) AS value, done FROM agent_steps
  QUALIFY row_number() OVER (PARTITION BY traj_id, step) = 1
)
, sw AS (
  SELECT swarm_id, step, avg(reward) AS reward, avg(value) AS value, bool_or(done) AS done FROM st GROUP BY swarm_id, step
), d AS (
  SELECT *, reward + 0.99 * coalesce(lead(value) OVER (PARTITION BY swarm_id ORDER BY step), 0.0) * (1 - CAST(done AS INTEGER)) - value AS delta,
    0.99 * 0.95 * (1 - CAST(done AS INTEGER)) AS c,
    row_number() OVER (PARTITION BY swarm_id ORDER BY step DESC) AS back
  FROM sw
), rec AS (
  SELECT swarm_id, step, back, delta AS adv FROM d WHERE back = 1
  UNION ALL
  SELECT d.swarm_id, d.step, d.back, d.delta + d.c * rec.adv
  FROM rec JOIN d ON d.swarm_id = rec.swarm_id AND d.back = rec.back + 1
)
SELECT d.swarm_id, d.step, d.reward, d.value, d.done, rec.adv AS advantage FROM d JOIN rec USING (swarm_id, step)
