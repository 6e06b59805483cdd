, before_sales AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at NULLS FIRST, show_id NULLS FIRST, ticket_date NULLS FIRST,
                                 ts NULLS FIRST, quantity NULLS FIRST, channel NULLS FIRST) AS rn
    FROM ticket_sales WHERE epoch(received_at) < epoch(TIMESTAMP '2026-06-01')
  ) WHERE rn = 1
),
kept_before AS (
  SELECT sale_id, show_id, ticket_date, ts, received_at, quantity, channel,
         DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day FROM before_sales
),
changed AS (
  SELECT DISTINCT day FROM (
    (SELECT * FROM kept_before EXCEPT SELECT * FROM v_sales) UNION ALL (SELECT * FROM v_sales EXCEPT SELECT * FROM kept_before)
  )
)
SELECT day,
  (SELECT count(*) FROM kept_before s WHERE s.day = c.day) AS sales_before,
  (SELECT count(*) FROM v_sales s WHERE s.day = c.day) AS sales_after,
  CAST(COALESCE((SELECT sum(COALESCE(quantity, 0)) FROM kept_before s WHERE s.day = c.day), 0) AS BIGINT) AS tickets_before,
  CAST(COALESCE((SELECT sum(COALESCE(quantity, 0)) FROM v_sales s WHERE s.day = c.day), 0) AS BIGINT) AS tickets_after
FROM changed c
