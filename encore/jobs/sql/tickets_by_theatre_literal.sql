SELECT theatre_id, CAST(sum(sold_total) AS BIGINT) AS tickets_sold FROM l_pairs GROUP BY theatre_id
