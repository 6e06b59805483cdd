"""Reading and writing tables: raw inputs, validated inputs, the ledger and saved state."""
