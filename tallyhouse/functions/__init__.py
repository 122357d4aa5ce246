"""Column expressions for dates, money, payment rules and CSV records."""
