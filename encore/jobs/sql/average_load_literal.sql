SELECT theatre_id, avg(sold_total) AS average_load FROM l_pairs GROUP BY theatre_id
