SELECT feed_id, linha, count(*) AS n_replay, count(*) FILTER (linha = in_force) AS n_kept,
       count(*) FILTER (linha <> in_force) AS n_missed,
       min(arrived_at) FILTER (linha <> in_force) AS first_missed, max(arrived_at) FILTER (linha <> in_force) AS last_missed
FROM steered s
WHERE linha = 'BRTLAGO' OR EXISTS (SELECT 1 FROM choices c WHERE c.feed_id = s.feed_id AND c.linha = s.linha)
GROUP BY feed_id, linha
