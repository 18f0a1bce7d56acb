-- Stock responses with their array of records, or the reason why they have none.
SELECT response_id, polled_at, elements,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed_request'
            WHEN elements IS NULL
              OR len([e FOR e IN elements IF json_type(e) = 'OBJECT']) < len(elements)
            THEN 'bad_payload'
       END AS failure
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body,
             CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                  WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
             END AS elements
      FROM inventory_polls)
