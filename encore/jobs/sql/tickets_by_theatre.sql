SELECT host_id, CAST(sum(sold_today) AS BIGINT) AS tickets_sold FROM v_daily GROUP BY host_id
