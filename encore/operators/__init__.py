"""DataFrame operators: scheduling, ticketing, postings, ledger mechanics, audits."""
