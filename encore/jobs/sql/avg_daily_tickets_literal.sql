SELECT theatre_id, CAST(trunc(sum(sold_total) / 60) AS BIGINT) AS avg_daily FROM l_pairs GROUP BY theatre_id
