SELECT theatre_id, opening_budget, closing_budget FROM l_budgets
