-- Valid input rows, horizon calendar and the chain every settlement query builds on.
-- Parameters are spelled {start} and {end}; views named after the raw tables hold the inputs.
t_theatres AS (
  SELECT DISTINCT theatre_id, capacity, CAST(opening_budget AS DECIMAL(18,2)) AS opening_budget, city FROM theatres
),
v_theatres AS (
  SELECT * FROM t_theatres
  WHERE theatre_id IS NOT NULL AND opening_budget IS NOT NULL
    AND theatre_id IN (SELECT theatre_id FROM t_theatres WHERE theatre_id IS NOT NULL GROUP BY theatre_id HAVING count(*) = 1)
),
t_shows AS (
  SELECT DISTINCT show_id, name, CAST(production_cost AS DECIMAL(18,2)) AS production_cost,
         CAST(distribution_cost AS DECIMAL(18,2)) AS distribution_cost FROM shows
),
v_shows AS (
  SELECT * FROM t_shows
  WHERE show_id IS NOT NULL
    AND show_id IN (SELECT show_id FROM t_shows WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) = 1)
),
v_productions AS (SELECT DISTINCT theatre_id, show_id FROM productions),
t_bookings AS (
  SELECT DISTINCT host_id, company_id, show_id, date_start, date_end,
         CAST(travel_cost AS DECIMAL(18,2)) AS travel_cost, CAST(staging_cost AS DECIMAL(18,2)) AS staging_cost,
         CAST(daily_fee AS DECIMAL(18,2)) AS daily_fee
  FROM bookings
),
v_bookings AS (
  SELECT * FROM t_bookings
  WHERE host_id IS NOT NULL AND company_id IS NOT NULL AND show_id IS NOT NULL
    AND date_start IS NOT NULL AND date_end IS NOT NULL AND date_end >= date_start
    AND travel_cost IS NOT NULL AND staging_cost IS NOT NULL AND daily_fee IS NOT NULL
),
t_tickets AS (SELECT DISTINCT show_id, ticket_date, CAST(price AS DECIMAL(18,2)) AS price FROM tickets),
v_tickets AS (
  SELECT * FROM t_tickets t
  WHERE show_id IS NOT NULL AND ticket_date IS NOT NULL AND price IS NOT NULL
    AND (SELECT count(*) FROM t_tickets u WHERE u.show_id = t.show_id AND u.ticket_date = t.ticket_date) = 1
),
t_sponsors AS (
  SELECT DISTINCT sponsor_id, name, CAST(amount AS DECIMAL(18,2)) AS amount, anchor_date, theatre_id, donation_type FROM sponsors
),
v_sponsors AS (
  SELECT * FROM t_sponsors
  WHERE sponsor_id IS NOT NULL AND amount IS NOT NULL
    AND sponsor_id IN (SELECT sponsor_id FROM t_sponsors WHERE sponsor_id IS NOT NULL GROUP BY sponsor_id HAVING count(*) = 1)
),
v_sales AS (
  SELECT sale_id, show_id, ticket_date, ts, received_at, quantity, channel,
         DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS day
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY received_at NULLS FIRST, show_id NULLS FIRST, ticket_date NULLS FIRST, ts NULLS FIRST,
               quantity NULLS FIRST, channel NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM ticket_sales)
  ) WHERE rn = 1
),
calendar AS (
  SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS s(g)
),
v_perf AS (
  SELECT b.host_id, b.company_id, b.show_id, b.date_start, b.date_end, c.day,
         c.day = b.date_start AS first_day, CAST(b.date_end - b.date_start + 1 AS INTEGER) AS run_days,
         b.travel_cost, b.staging_cost, b.daily_fee
  FROM v_bookings b JOIN calendar c ON c.day BETWEEN b.date_start AND b.date_end
),
show_day AS (
  SELECT show_id, day, host_id, company_id, n_performances FROM (
    SELECT show_id, day, host_id, company_id,
           count(*) OVER (PARTITION BY show_id, day) AS n_performances,
           row_number() OVER (PARTITION BY show_id, day ORDER BY date_start, host_id, company_id) AS rn
    FROM v_perf
  ) WHERE rn = 1
),
v_ticket_days AS (
  SELECT t.show_id, t.ticket_date, d.day, d.host_id, d.company_id, th.capacity,
         CAST(t.ticket_date - d.day AS INTEGER) AS days_to_event, d.n_performances, t.price
  FROM v_tickets t JOIN show_day d ON d.show_id = t.show_id
  LEFT JOIN v_theatres th ON th.theatre_id = d.host_id
),
v_daily AS (
  SELECT td.*, CAST(COALESCE((
    SELECT sum(COALESCE(s.quantity, 0)) FROM v_sales s
    WHERE s.show_id = td.show_id AND s.ticket_date = td.ticket_date AND s.day = td.day), 0) AS BIGINT) AS sold_today
  FROM v_ticket_days td
),
v_cumulative AS (
  SELECT *, CAST(sum(sold_today) OVER (PARTITION BY show_id, ticket_date ORDER BY day) AS BIGINT) AS sold_total FROM v_daily
),
-- Literal ticket-days are those of shows whose id is a theatre's, with that theatre's capacity.
all_cumulative AS (
  SELECT *, false AS literal FROM v_cumulative
  UNION ALL SELECT c.* REPLACE (t.capacity AS capacity), true FROM v_cumulative c JOIN v_theatres t ON t.theatre_id = c.show_id
),
all_priced AS (
  SELECT *, CASE tier
      WHEN 1 THEN CAST(trunc(price / 2) AS DECIMAL(18,2))
      WHEN 2 THEN CAST(round(price * 0.7, 0) AS DECIMAL(18,2))
      WHEN 3 THEN CAST(round(price * 0.8, 0) AS DECIMAL(18,2))
      ELSE CAST(round(price, 0) AS DECIMAL(18,2)) END AS reduced_price
  FROM (
    SELECT *, CASE
        WHEN days_to_event = 0 AND capacity IS NOT NULL AND sold_total < 0.3 * capacity THEN 1
        WHEN days_to_event = 0 AND capacity IS NOT NULL AND sold_total < 0.5 * capacity THEN 2
        WHEN days_to_event < 15 THEN 3
        ELSE 4 END AS tier
    FROM all_cumulative
  )
),
v_priced AS (SELECT * EXCLUDE (literal) FROM all_priced WHERE NOT literal),
l_priced AS (SELECT * EXCLUDE (literal) FROM all_priced WHERE literal),
v_due AS (
  SELECT s.sponsor_id, s.theatre_id, c.day, upper(rtrim(s.donation_type)) AS donation_type, s.amount
  FROM v_sponsors s JOIN calendar c ON s.anchor_date IS NOT NULL AND (
       (upper(rtrim(s.donation_type)) = 'SINGLE' AND c.day = s.anchor_date)
    OR (upper(rtrim(s.donation_type)) = 'MONTHLY' AND day(c.day) = day(s.anchor_date) AND c.day >= s.anchor_date)
    OR (upper(rtrim(s.donation_type)) = 'YEARLY' AND day(c.day) = day(s.anchor_date)
        AND month(c.day) = month(s.anchor_date) AND c.day >= s.anchor_date))
),
p_travel AS (
  SELECT day, company_id AS payer_id, CAST(NULL AS BIGINT) AS receiver_id, travel_cost AS amount, 'Travel Costs' AS label,
         host_id, company_id, show_id, date_start, date_end, travel_cost, staging_cost, daily_fee
  FROM v_perf WHERE first_day AND host_id <> company_id
),
p_staging AS (
  SELECT day, host_id AS payer_id, CASE WHEN host_id <> company_id THEN company_id END AS receiver_id,
         CAST(staging_cost * run_days AS DECIMAL(18,2)) AS amount, 'Staging Costs' AS label,
         host_id, company_id, show_id, date_start, date_end, travel_cost, staging_cost, daily_fee
  FROM v_perf WHERE first_day
),
p_fees AS (
  SELECT day, company_id AS payer_id, CAST(NULL AS BIGINT) AS receiver_id, daily_fee AS amount, 'Comedian Fees' AS label,
         host_id, company_id, show_id, date_start, date_end, travel_cost, staging_cost, daily_fee
  FROM v_perf
),
p_tickets AS (
  SELECT day, show_id, ticket_date, CAST(NULL AS BIGINT) AS payer_id, company_id AS receiver_id, sold_today, reduced_price,
         CAST(round(0.9775 * sold_today * reduced_price, 0) AS DECIMAL(18,2)) AS amount, 'Ticket Sold' AS label
  FROM v_priced
),
p_sponsors AS (
  SELECT day, sponsor_id, CAST(NULL AS BIGINT) AS payer_id, theatre_id AS receiver_id, amount, 'Sponsors' AS label FROM v_due
),
v_postings AS (
  SELECT day, 1 AS step, payer_id, receiver_id, amount, label, host_id AS k_host, company_id AS k_company,
         CAST(NULL AS DATE) AS k_td, show_id AS k_show, date_start AS k_start, date_end AS k_end,
         travel_cost AS k_travel, staging_cost AS k_staging, daily_fee AS k_fee, CAST(NULL AS BIGINT) AS k_receiver,
         CAST(NULL AS BIGINT) AS k_sponsor FROM p_travel
  UNION ALL SELECT day, 2, payer_id, receiver_id, amount, label, host_id, company_id, NULL, show_id, date_start, date_end,
         travel_cost, staging_cost, daily_fee, NULL, NULL FROM p_staging
  UNION ALL SELECT day, 3, payer_id, receiver_id, amount, label, host_id, company_id, NULL, show_id, date_start, date_end,
         travel_cost, staging_cost, daily_fee, NULL, NULL FROM p_fees
  UNION ALL SELECT day, 4, payer_id, receiver_id, amount, label, NULL, NULL, ticket_date, show_id, NULL, NULL,
         NULL, NULL, NULL, receiver_id, NULL FROM p_tickets
  UNION ALL SELECT day, 5, payer_id, receiver_id, amount, label, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, sponsor_id FROM p_sponsors
),
v_numbered AS (
  SELECT *, row_number() OVER (ORDER BY day, step, k_host, k_company, k_td, k_show, k_start, k_end,
                                        k_travel, k_staging, k_fee, k_receiver, k_sponsor) AS transaction_id
  FROM v_postings
),
v_legs AS (
  SELECT n.transaction_id, n.day, n.step, n.k_td, n.k_show, t.theatre_id, 'pay' AS side, -n.amount AS delta, t.opening_budget
  FROM v_numbered n JOIN v_theatres t ON t.theatre_id = n.payer_id
  UNION ALL
  SELECT n.transaction_id, n.day, n.step, n.k_td, n.k_show, t.theatre_id, 'receive', n.amount, t.opening_budget
  FROM v_numbered n JOIN v_theatres t ON t.theatre_id = n.receiver_id
),
v_balances AS (
  SELECT *, CAST(opening_budget + sum(delta) OVER (
      PARTITION BY theatre_id
      ORDER BY day, step, CASE WHEN step = 4 THEN k_td END, CASE WHEN step = 4 THEN k_show END
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
  FROM v_legs
),
v_ledger AS (
  SELECT n.transaction_id, n.day, n.payer_id, n.receiver_id, COALESCE(p.balance, r.balance) AS balance, n.amount, n.label, n.step
  FROM v_numbered n
  LEFT JOIN v_balances p ON p.transaction_id = n.transaction_id AND p.side = 'pay'
  LEFT JOIN v_balances r ON r.transaction_id = n.transaction_id AND r.side = 'receive'
)
