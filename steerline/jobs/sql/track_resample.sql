WITH linked AS (
    SELECT *, lead({'latitude': latitude, 'longitude': longitude, 'datahora': datahora})
              OVER (PARTITION BY codigo ORDER BY datahora) AS n
    FROM fixes
)
SELECT codigo, fix_at AS minute_at, latitude, longitude, linha, false AS interpolated
FROM fixes
WHERE datahora % 60000 = 0
UNION ALL
SELECT codigo, make_timestamptz(tick * 1000),
       latitude + (n.latitude - latitude) * (tick - datahora) / (n.datahora - datahora),
       longitude + (n.longitude - longitude) * (tick - datahora) / (n.datahora - datahora), linha, true
FROM (SELECT *, unnest(range((datahora // 60000 + 1) * 60000, n.datahora, 60000)) AS tick
      FROM linked WHERE n.datahora - datahora <= 300000)
