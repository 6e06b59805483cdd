, c_days AS (
  SELECT p.*, CAST(p.day AS TIMESTAMP) + INTERVAL 2 DAY AS closes FROM v_priced p
),
c_counted AS (
  SELECT d.show_id, d.ticket_date, d.day, d.company_id, d.capacity, d.days_to_event, d.price, d.sold_today, d.reduced_price,
    COALESCE((SELECT sum(COALESCE(s.quantity, 0)) FROM v_sales s WHERE s.show_id = d.show_id AND s.ticket_date = d.ticket_date
      AND s.day = d.day AND epoch(s.received_at) < epoch(d.closes)), 0) AS closed_today,
    COALESCE((SELECT sum(COALESCE(s.quantity, 0)) FROM v_sales s
      JOIN v_ticket_days e ON e.show_id = s.show_id AND e.ticket_date = s.ticket_date AND e.day = s.day
      WHERE s.show_id = d.show_id AND s.ticket_date = d.ticket_date AND s.day <= d.day
      AND epoch(s.received_at) < epoch(d.closes)), 0) AS closed_total
  FROM c_days d
),
c_amounts AS (
  SELECT *, CAST(round(0.9775 * sold_today * reduced_price, 0) AS DECIMAL(18,2)) AS final_amount,
    CAST(round(0.9775 * closed_today * CASE
      WHEN days_to_event = 0 AND capacity IS NOT NULL AND closed_total < 0.3 * capacity THEN CAST(trunc(price / 2) AS DECIMAL(18,2))
      WHEN days_to_event = 0 AND capacity IS NOT NULL AND closed_total < 0.5 * capacity THEN CAST(round(price * 0.7, 0) AS DECIMAL(18,2))
      WHEN days_to_event < 15 THEN CAST(round(price * 0.8, 0) AS DECIMAL(18,2))
      ELSE CAST(round(price, 0) AS DECIMAL(18,2)) END, 0) AS DECIMAL(18,2)) AS closed_amount
  FROM c_counted
)
SELECT day, show_id, ticket_date, company_id AS receiver_id, closed_amount, final_amount,
       CAST(final_amount - closed_amount AS DECIMAL(18,2)) AS correction
FROM c_amounts WHERE final_amount <> closed_amount
