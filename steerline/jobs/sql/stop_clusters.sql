WITH RECURSIVE standing AS (
    SELECT codigo, floor(4096 * latitude)::INT AS cell_y, floor(4096 * longitude)::INT AS cell_x
    FROM records WHERE codigo IS NOT NULL AND located AND velocidade = 0
),
dense AS (SELECT cell_y, cell_x, count(*) AS n_records FROM standing GROUP BY ALL HAVING count(DISTINCT codigo) >= 2),
reached (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x
    FROM reached r JOIN dense d ON d.cell_y BETWEEN r.y - 1 AND r.y + 1 AND d.cell_x BETWEEN r.x - 1 AND r.x + 1
),
named AS (
    SELECT cell_y, cell_x, first(y ORDER BY y, x) AS cluster_y, first(x ORDER BY y, x) AS cluster_x, count(*) AS cluster_cells
    FROM reached GROUP BY cell_y, cell_x
),
fleets AS (
    SELECT cluster_y, cluster_x, count(DISTINCT codigo) AS cluster_vehicles
    FROM standing JOIN named USING (cell_y, cell_x) GROUP BY ALL
)
SELECT cell_y, cell_x, n_records, cluster_y, cluster_x, cluster_cells, cluster_vehicles
FROM dense JOIN named USING (cell_y, cell_x) JOIN fleets USING (cluster_y, cluster_x)
