SELECT transaction_id, day, payer_id, receiver_id, balance, amount, label FROM v_ledger
