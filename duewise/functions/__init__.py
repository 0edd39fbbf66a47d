"""Column expressions for schedule text parsing and date arithmetic."""
