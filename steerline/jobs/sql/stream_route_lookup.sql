SELECT record_id, p.linha,
       CASE WHEN count(r.id_migracao_trajeto) = 0 THEN 'unknown' WHEN bool_or(r.linha = p.linha) THEN 'match'
            ELSE 'mismatch' END AS route_status,
       min(r.linha) AS route_linha, coalesce(p.linha IN (SELECT linha FROM line_menu), false) AS listed
FROM bus_positions p LEFT JOIN routes r ON r.id_migracao_trajeto = p.id_migracao_trajeto
GROUP BY record_id, p.linha
