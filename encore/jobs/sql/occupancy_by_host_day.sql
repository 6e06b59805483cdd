SELECT host_id, day, CAST(sum(sold_today) AS BIGINT) AS seats_sold, max(capacity) AS capacity,
       CASE WHEN max(capacity) IS NULL OR max(capacity) = 0 THEN NULL ELSE sum(sold_today) / max(capacity) END AS load_factor
FROM v_daily GROUP BY host_id, day
