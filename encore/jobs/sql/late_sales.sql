SELECT sale_id, show_id, ts, received_at, watermark FROM (
  SELECT sale_id, show_id, ts, received_at,
         max(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
           - INTERVAL 1 DAY AS watermark
  FROM ticket_sales
) WHERE ts < watermark
