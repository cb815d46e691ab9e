WITH ground AS (
    SELECT *, count(*) OVER (PARTITION BY linha) AS size
    FROM (SELECT DISTINCT linha, floor(256 * latitude) AS y, floor(256 * longitude) AS x
          FROM records WHERE located AND linha IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.linha AS linha_a, b.linha AS linha_b, count(*) / (a.size + b.size - count(*)) AS est_overlap
FROM ground a JOIN ground b ON a.y = b.y AND a.x = b.x AND a.linha < b.linha
GROUP BY a.linha, b.linha, a.size, b.size
HAVING est_overlap >= 0.5
