SELECT zoom, floor((longitude + 180) / 360 * pow(2, zoom))::INT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, zoom))::INT AS tile_y,
       count(*) AS n_records, count(DISTINCT codigo) AS n_vehicles, count(DISTINCT linha) AS n_lines,
       avg(velocidade) FILTER (sane_speed) AS mean_speed
FROM (SELECT *, unnest([10, 13, 16, 18]) AS zoom FROM records WHERE located AND abs(latitude) <= 85 AND longitude < 180)
GROUP BY zoom, tile_x, tile_y
