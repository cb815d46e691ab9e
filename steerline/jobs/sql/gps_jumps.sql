WITH packed AS (SELECT *, {'latitude': latitude, 'longitude': longitude, 'datahora': datahora} AS f FROM fixes),
linked AS (
    SELECT *, lag(f) OVER track AS p, lead(f) OVER track AS n FROM packed WINDOW track AS (PARTITION BY codigo ORDER BY datahora)
),
speeds AS (
    SELECT *, list_transform([{'a': p, 'b': f}, {'a': f, 'b': n}, {'a': p, 'b': n}], lambda leg:
           2 * 6371000 * asin(least(1, sqrt(
             pow(sin(radians(leg.b.latitude - leg.a.latitude) / 2), 2)
             + cos(radians(leg.a.latitude)) * cos(radians(leg.b.latitude)) * pow(sin(radians(leg.b.longitude - leg.a.longitude) / 2), 2))))
           / (leg.b.datahora - leg.a.datahora) * 3600) AS kmh
    FROM linked
)
SELECT record_id, codigo, latitude, longitude, kmh[1] AS kmh_in, kmh[2] AS kmh_out
FROM speeds
WHERE kmh[1] > 150 AND kmh[2] > 150 AND kmh[3] <= 150
