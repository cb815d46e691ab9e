WITH usable AS (
    SELECT * FROM timely WHERE sane_speed
    QUALIFY row_number() OVER (PARTITION BY codigo, datahora ORDER BY record_id) = 1
),
marked AS (
    SELECT *, coalesce(lag(velocidade) OVER track <= 60 OR datahora - lag(datahora) OVER track > 120000, true) AS begins
    FROM usable
    WINDOW track AS (PARTITION BY codigo ORDER BY datahora)
)
SELECT codigo, min(fix_at) AS started_at, max(fix_at) AS ended_at, count(*) AS n_fixes, max(velocidade) AS max_speed,
       first(linha ORDER BY datahora) AS linha
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY codigo ORDER BY datahora) AS episode FROM marked)
WHERE velocidade > 60
GROUP BY codigo, episode
HAVING n_fixes >= 2
