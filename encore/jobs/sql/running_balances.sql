SELECT transaction_id, theatre_id, day, step, delta, balance FROM v_balances
