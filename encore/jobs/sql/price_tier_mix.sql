SELECT show_id, tier, count(*) AS n_ticket_days, CAST(sum(sold_today) AS BIGINT) AS tickets_sold,
       CAST(sum(round(0.9775 * sold_today * reduced_price, 0)) AS DECIMAL(18,2)) AS revenue
FROM v_priced GROUP BY show_id, tier
