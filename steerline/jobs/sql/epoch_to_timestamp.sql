SELECT record_id,
       CASE WHEN datahora // 1000 BETWEEN -62135596800 AND 253402300799 THEN make_timestamptz(datahora // 1000 * 1000000) END AS fix_time,
       CASE WHEN datahora // 1000 BETWEEN -62135586000 AND 253402300799
            THEN strftime(make_timestamp((datahora // 1000 - 10800) * 1000000), '%Y-%m-%dT%H:%M:%S.000-03:00') END AS local_text
FROM bus_positions
