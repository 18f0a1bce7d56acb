SELECT field,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'null'))
       END AS json_type,
       count(*) AS records, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       min(number)::DOUBLE AS lowest, max(number)::DOUBLE AS highest
FROM (SELECT *, CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN TRY_CAST(value::VARCHAR AS DECIMAL(38, 4)) END AS number
      FROM (SELECT polled_at, unnest(json_keys(r)) AS field, unnest(json_extract(r, '$.*')) AS value
            FROM (SELECT polled_at, unnest(elements) AS r FROM responses WHERE failure IS NULL)))
GROUP BY 1, 2
