WITH names AS (
    SELECT id_migracao_trajeto,
           trim(regexp_replace(translate(upper(nfc_normalize(trajeto)), '–—', '--'), '[ \t\r\n]+', ' ', 'g'), ' ') AS name,
           count(*) AS n, count(DISTINCT trajeto) AS spellings
    FROM bus_positions
    WHERE trajeto IS NOT NULL AND isfinite(id_migracao_trajeto)
    GROUP BY ALL
),
named AS (
    SELECT id_migracao_trajeto, first(name ORDER BY n DESC, name) AS route_name, sum(n)::BIGINT AS n_records,
           sum(spellings)::BIGINT AS n_spellings, count(*) AS n_names
    FROM names
    GROUP BY id_migracao_trajeto
),
split AS (SELECT *, CASE WHEN contains(route_name, ' - ') THEN route_name[instr(route_name, ' - ') + 3:] END AS ends FROM named)
SELECT id_migracao_trajeto, route_name,
       CASE WHEN contains(ends, ' X ') THEN left(ends, instr(ends, ' X ') - 1) END AS origin,
       CASE WHEN contains(ends, ' X ') THEN ends[instr(ends, ' X ') + 3:] END AS destination,
       n_records, n_spellings, n_names
FROM split
