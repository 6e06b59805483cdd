SELECT theatre_id, opening_budget, lowest_balance, first_day FROM (
  SELECT theatre_id, opening_budget, balance AS lowest_balance, day AS first_day,
         row_number() OVER (PARTITION BY theatre_id ORDER BY balance, day) AS rn
  FROM v_balances) WHERE rn = 1
