SELECT t.theatre_id,
       count(*) FILTER (WHERE COALESCE(e.end_balance, t.opening_budget) < 0) AS days_in_red,
       min(c.day) FILTER (WHERE COALESCE(e.end_balance, t.opening_budget) < 0) AS first_red_day
FROM v_theatres t CROSS JOIN calendar c
LEFT JOIN LATERAL (
  SELECT b.balance AS end_balance FROM v_balances b
  WHERE b.theatre_id = t.theatre_id AND b.day <= c.day ORDER BY b.day DESC, b.transaction_id DESC LIMIT 1
) e ON TRUE
GROUP BY t.theatre_id
