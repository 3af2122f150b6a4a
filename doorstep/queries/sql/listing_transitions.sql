SELECT from_id, to_id, count(*) AS n_moves, count(DISTINCT anonymized_session_id) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS probability
FROM session_moves
GROUP BY from_id, to_id
