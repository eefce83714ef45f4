-- Annealed coefficient (0.9 per round from 1) and shaped reward per training round.
WITH r AS (SELECT * FROM swarm_rounds QUALIFY row_number() OVER (PARTITION BY run_id, round_no) = 1)
SELECT run_id, round_no, greatest(0.0, pow(0.9, round_no)) AS lambda,
  greatest(0.0, pow(0.9, round_no)) * parallel_reward + greatest(0.0, pow(0.9, round_no)) * finish_reward + performance_reward AS total_reward
FROM r
