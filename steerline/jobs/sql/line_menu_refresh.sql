SELECT linha, CASE WHEN n_entries IS NULL THEN 'unlisted' WHEN n_records IS NULL THEN 'idle' ELSE 'active' END AS status,
       coalesce(n_entries, 0) AS n_entries, first_entry_id, coalesce(n_records, 0) AS n_records,
       coalesce(n_vehicles, 0) AS n_vehicles, last_seen, coalesce(n_choices, 0) AS n_choices
FROM (SELECT linha, count(*) AS n_entries, min(entry_id) AS first_entry_id FROM line_menu GROUP BY linha)
FULL JOIN (SELECT linha, count(*) AS n_records, count(DISTINCT codigo) AS n_vehicles, max(captured_at) AS last_seen
           FROM bus_positions WHERE linha IS NOT NULL GROUP BY linha) USING (linha)
LEFT JOIN (SELECT linha, count(*) AS n_choices FROM choices GROUP BY linha) USING (linha)
