SELECT host_id, CAST(trunc(sum(sold_today) / (DATE '{end}' - DATE '{start}' + 1)) AS BIGINT) AS avg_daily FROM v_daily GROUP BY host_id
