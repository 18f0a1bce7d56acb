SELECT polled_at, count(*) FILTER (position IS NULL) AS responses,
       count(*) FILTER (failure = 'failed_request') AS failed_requests,
       count(*) FILTER (failure = 'bad_payload') AS bad_payloads,
       count(position) AS products_fetched,
       count(position) - count(stock_quantity) AS records_skipped,
       count(*) FILTER (stock_quantity < 10) AS alerts_raised
FROM (SELECT * FROM responses UNION ALL BY NAME SELECT * FROM records)
GROUP BY polled_at
