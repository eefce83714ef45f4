-- Generalised advantage estimates (gamma 0.99, lambda 0.95) of every step of every trajectory.
WITH RECURSIVE st AS (
  SELECT swarm_id, traj_id, step, reward, coalesce(value, 0.0) AS value, done FROM agent_steps
  QUALIFY row_number() OVER (PARTITION BY traj_id, step) = 1
)
, d AS (
  SELECT swarm_id, traj_id, step,
    reward + 0.99 * coalesce(lead(value) OVER (PARTITION BY traj_id ORDER BY step), 0.0) * (1 - CAST(done AS INTEGER)) - value AS delta,
    0.99 * 0.95 * (1 - CAST(done AS INTEGER)) AS c,
    row_number() OVER (PARTITION BY traj_id ORDER BY step DESC) AS back
  FROM st
), rec AS (
  SELECT swarm_id, traj_id, step, back, delta AS adv FROM d WHERE back = 1
  UNION ALL
  SELECT d.swarm_id, d.traj_id, d.step, d.back, d.delta + d.c * rec.adv
  FROM rec JOIN d ON d.traj_id = rec.traj_id AND d.back = rec.back + 1
)
SELECT swarm_id, traj_id, step, adv AS advantage FROM rec
