WITH generations AS (
    SELECT snapshot_id, (min(captured_at) >= '2025-03-12 00:00:00+00')::INT AS generation FROM records GROUP BY 1
), vehicles AS (
    SELECT * FROM records WHERE codigo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, codigo ORDER BY datahora DESC NULLS LAST, record_id) = 1
), counted AS (
    SELECT snapshot_id, (row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, linha NULLS LAST))::INT AS place,
           linha, count(*) AS n_vehicles, count(*) FILTER (velocidade = 0) AS n_stopped
    FROM vehicles GROUP BY snapshot_id, linha
    UNION ALL
    SELECT snapshot_id, 0, NULL, count(*), count(*) FILTER (velocidade = 0) FROM vehicles GROUP BY snapshot_id
)
SELECT * FROM counted JOIN generations USING (snapshot_id) WHERE place <= [3, 5][generation + 1]
