WITH marked AS (
    SELECT *, coalesce(lag(station_id) OVER track <> station_id OR datahora - lag(datahora) OVER track > 300000, true) AS begins
    FROM station_fixes
    WINDOW track AS (PARTITION BY codigo ORDER BY datahora)
)
SELECT codigo, min(fix_at) AS entered_at, max(fix_at) AS left_at, station_id, first(linha ORDER BY datahora) AS linha,
       count(*) AS n_fixes
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY codigo ORDER BY datahora) AS visit FROM marked)
WHERE station_id IS NOT NULL
GROUP BY codigo, visit, station_id
