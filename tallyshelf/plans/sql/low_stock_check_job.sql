-- A response falls to the first call that comes after it: one later for each time that a poll up to it has passed.
SELECT (1 + (latest > TIMESTAMP '2025-06-30 12:00')::INT + (latest > TIMESTAMP '2025-06-30 12:30')::INT
          + (latest > TIMESTAMP '2025-06-30 13:00')::INT) AS check_number,
       polled_at, count(*) AS responses,
       coalesce(sum(fetched), 0)::BIGINT AS products_fetched,
       (count(failure) + coalesce(sum(skipped), 0))::BIGINT AS rejects,
       coalesce(sum(low), 0)::BIGINT AS alerts_raised,
       (alerts_raised + 39) // 40 AS digest_pages
FROM (SELECT *, max(polled_at) OVER (ORDER BY response_id) AS latest FROM responses)
LEFT JOIN (SELECT response_id, count(*) AS fetched, count(*) - count(stock_quantity) AS skipped,
                  count(*) FILTER (stock_quantity < 10) AS low
           FROM records
           GROUP BY response_id) USING (response_id)
GROUP BY 1, 2
