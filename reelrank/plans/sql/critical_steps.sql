-- Rounds and critical path (main steps plus the longest sub-agent, summed) per swarm run.
SELECT run_id, count(*) AS n_rounds,
  CAST(sum(main_steps + coalesce(list_max(subagent_steps), 0)) AS BIGINT) AS critical_steps
FROM swarm_rounds GROUP BY run_id
