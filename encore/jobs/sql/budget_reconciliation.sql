, moved AS (
  SELECT theatre_id, sum(net) AS net, sum(net_literal) AS net_literal FROM (
    SELECT payer_id AS theatre_id, -amount AS net, 0 AS net_literal FROM v_ledger UNION ALL SELECT receiver_id, amount, 0 FROM v_ledger
    UNION ALL SELECT payer_id, 0, -amount FROM l_ledger UNION ALL SELECT receiver_id, 0, amount FROM l_ledger
  ) GROUP BY theatre_id
)
SELECT b.theatre_id, b.opening_budget, b.opening_budget + COALESCE(m.net, 0) AS closing_budget, COALESCE(m.net, 0) AS net, 0 AS gap,
       b.closing_budget AS closing_budget_literal, COALESCE(m.net_literal, 0) AS net_literal,
       b.closing_budget - b.opening_budget - COALESCE(m.net_literal, 0) AS gap_literal
FROM l_budgets b LEFT JOIN moved m ON m.theatre_id = b.theatre_id
