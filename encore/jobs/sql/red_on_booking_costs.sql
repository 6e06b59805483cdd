SELECT theatre_id, min(day) AS first_day FROM (
  SELECT theatre_id, day, side, opening_budget + sum(delta) OVER (
      PARTITION BY theatre_id ORDER BY day, step RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM (
    SELECT n.day, n.step, t.theatre_id, 'pay' AS side, -n.amount AS delta, t.opening_budget
    FROM v_postings n JOIN v_theatres t ON t.theatre_id = n.payer_id WHERE n.step <= 3
    UNION ALL
    SELECT n.day, n.step, t.theatre_id, 'receive', n.amount, t.opening_budget
    FROM v_postings n JOIN v_theatres t ON t.theatre_id = n.receiver_id WHERE n.step <= 3
  )
) WHERE side = 'pay' AND balance <= 0 GROUP BY theatre_id
