WITH RECURSIVE hops AS (
    SELECT station_id AS a, lead(station_id) OVER track AS b, lead(datahora) OVER track - datahora AS millis
    FROM station_fixes
    WHERE station_id IS NOT NULL
    WINDOW track AS (PARTITION BY codigo ORDER BY datahora)
),
links AS (
    SELECT a, b, list_sort(list(millis))[(count(*) + 1) // 2] AS millis
    FROM hops WHERE a <> b AND millis <= 600000 GROUP BY a, b HAVING count(*) >= 2
),
-- A score is the time in milliseconds times a million, plus the number of links.
best (a, b, score) USING KEY (a, b) AS (
    SELECT a, b, millis * 1000000 + 1 FROM links
    UNION ALL
    SELECT p.a, l.b, min(p.score + l.millis * 1000000 + 1)
    FROM best p JOIN links l ON l.a = p.b
    LEFT JOIN recurring.best known ON known.a = p.a AND known.b = l.b
    WHERE l.b <> p.a AND (known.score IS NULL OR p.score + l.millis * 1000000 + 1 < known.score)
    GROUP BY p.a, l.b
)
SELECT a AS from_station, b AS to_station, score // 1000000 AS travel_ms, (score % 1000000)::INT AS n_links
FROM best
