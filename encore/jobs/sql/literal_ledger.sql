-- The settlement as originally run: what is logged, and what in truth changes a budget.
l_tickets AS (
  SELECT day, show_id, ticket_date, company_id AS receiver_id, sold_today, reduced_price,
         CAST(round(0.9775 * sold_today * reduced_price, 0) AS DECIMAL(18,2)) AS amount
  FROM l_priced
  UNION ALL
  SELECT DISTINCT p.day, t.show_id, t.ticket_date, p.company_id, 0, t.price, CAST(0 AS DECIMAL(18,2))
  FROM v_tickets t JOIN v_perf p ON p.show_id = t.show_id
  WHERE NOT EXISTS (SELECT 1 FROM l_priced l WHERE l.show_id = t.show_id AND l.ticket_date = t.ticket_date AND l.day = p.day)
),
l_sponsors AS (
  SELECT c.day, s.sponsor_id, s.theatre_id, s.amount
  FROM v_sponsors s JOIN calendar c ON s.anchor_date IS NOT NULL AND (
       (upper(rtrim(s.donation_type)) = 'SINGLE' AND c.day = s.anchor_date)
    OR (upper(rtrim(s.donation_type)) = 'MONTHLY' AND day(c.day) = day(s.anchor_date))
    OR (upper(rtrim(s.donation_type)) = 'YEARLY' AND day(c.day) = day(s.anchor_date) AND month(c.day) = month(s.anchor_date)))
  WHERE c.day IN (SELECT day FROM v_perf)
),
l_postings AS (
  SELECT day, 1 AS step, company_id AS payer_id, CAST(NULL AS BIGINT) AS receiver_id, travel_cost AS amount, 'Travel Costs' AS label,
         CASE WHEN host_id <> company_id THEN travel_cost END AS effect, host_id AS k1, company_id AS k2, CAST(NULL AS DATE) AS k_td,
         show_id AS k3, date_start AS k4, date_end AS k5, travel_cost AS k6, staging_cost AS k7, daily_fee AS k8,
         CAST(NULL AS BIGINT) AS k9, CAST(NULL AS BIGINT) AS k10
  FROM v_perf WHERE first_day
  UNION ALL SELECT day, 2, payer_id, receiver_id, amount, label, amount, host_id, company_id, NULL, show_id, date_start, date_end,
         travel_cost, staging_cost, daily_fee, NULL, NULL FROM p_staging
  UNION ALL SELECT day, 3, company_id, NULL, travel_cost, 'Comedian Fees', daily_fee, host_id, company_id, NULL, show_id, date_start,
         date_end, travel_cost, staging_cost, daily_fee, NULL, NULL FROM v_perf
  UNION ALL SELECT day, 4, NULL, receiver_id, amount, 'Ticket Sold', amount, NULL, NULL, ticket_date, show_id, NULL, NULL, NULL, NULL, NULL,
         receiver_id, NULL FROM l_tickets
  UNION ALL SELECT day, 5, NULL, theatre_id, amount, 'Sponsors', amount, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, sponsor_id
  FROM l_sponsors
),
l_numbered AS (
  SELECT *, row_number() OVER (ORDER BY day, step, k1, k2, k_td, k3, k4, k5, k6, k7, k8, k9, k10) AS transaction_id FROM l_postings
),
l_sides AS (
  SELECT n.*, t.theatre_id, t.opening_budget, 'pay' AS side, -n.effect AS wanted FROM l_numbered n JOIN v_theatres t ON t.theatre_id = n.payer_id
  UNION ALL
  SELECT n.*, t.theatre_id, t.opening_budget, 'receive', n.effect FROM l_numbered n JOIN v_theatres t ON t.theatre_id = n.receiver_id
),
l_legs AS (
  SELECT *, CASE WHEN wanted IS NOT NULL AND (step = 4 OR transaction_id = min(CASE WHEN wanted IS NOT NULL THEN transaction_id END)
                      OVER (PARTITION BY theatre_id, day, step, side)) THEN wanted ELSE 0 END AS delta
  FROM l_sides
),
l_balances AS (
  SELECT *, CAST(opening_budget + sum(delta) OVER (
      PARTITION BY theatre_id ORDER BY day, step, CASE WHEN step = 4 THEN k_td END, CASE WHEN step = 4 THEN k3 END
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
  FROM l_legs
),
l_ledger AS (
  SELECT n.transaction_id, n.day, n.payer_id, n.receiver_id, CAST(round(COALESCE(p.balance, r.balance), 0) AS DECIMAL(18,2)) AS balance,
         CAST(round(n.amount, 0) AS DECIMAL(18,2)) AS amount, n.label
  FROM l_numbered n
  LEFT JOIN l_balances p ON p.transaction_id = n.transaction_id AND p.side = 'pay'
  LEFT JOIN l_balances r ON r.transaction_id = n.transaction_id AND r.side = 'receive'
),
l_budgets AS (
  SELECT t.theatre_id, t.opening_budget,
         CAST(t.opening_budget + COALESCE((SELECT sum(delta) FROM l_legs l WHERE l.theatre_id = t.theatre_id), 0) AS DECIMAL(18,2)) AS closing_budget
  FROM v_theatres t
),
l_state AS (
  SELECT t.show_id, t.ticket_date, t.price, COALESCE(l.reduced_price, t.price) AS reduced_price, COALESCE(l.sold_total, 0) AS sold_total,
         COALESCE(l.sold_today, 0) AS sold_today, l.day AS last_day
  FROM v_tickets t LEFT JOIN (
    SELECT * FROM l_priced QUALIFY row_number() OVER (PARTITION BY show_id, ticket_date ORDER BY day DESC) = 1
  ) l ON l.show_id = t.show_id AND l.ticket_date = t.ticket_date
),
l_pairs AS (
  SELECT s.*, t.theatre_id FROM l_state s JOIN v_bookings b ON b.show_id = s.show_id JOIN v_theatres t ON t.theatre_id = s.show_id
)
