, e_rows AS (
  SELECT show_id, day, -amount AS earned FROM p_travel
  UNION ALL SELECT show_id, day, CASE WHEN receiver_id IS NULL THEN -amount ELSE amount END FROM p_staging
  UNION ALL SELECT show_id, day, -amount FROM p_fees
  UNION ALL SELECT show_id, day, amount FROM p_tickets
),
e_days AS (SELECT DISTINCT show_id, day, sum(earned) OVER (PARTITION BY show_id ORDER BY day) AS so_far FROM e_rows)
SELECT s.show_id, s.investment, CAST(COALESCE(e.earnings, 0) AS DECIMAL(18,2)) AS earnings,
       CAST(s.investment - COALESCE(e.earnings, 0) AS DECIMAL(18,2)) AS remaining,
       (SELECT min(d.day) FROM e_days d WHERE d.show_id = s.show_id AND d.so_far >= s.investment) AS payback_day
FROM (SELECT show_id, CAST(production_cost + distribution_cost AS DECIMAL(18,2)) AS investment FROM v_shows) s
LEFT JOIN (SELECT show_id, sum(earned) AS earnings FROM e_rows GROUP BY show_id) e ON e.show_id = s.show_id
