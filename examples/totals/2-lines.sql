-- A vehicle that changes line is withdrawn from the old one.
-- @key linha
SELECT linha, count(*) AS n_vehicles FROM input2 GROUP BY linha
