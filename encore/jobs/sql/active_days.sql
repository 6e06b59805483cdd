SELECT day, count(*) AS n_performances FROM v_perf GROUP BY day
