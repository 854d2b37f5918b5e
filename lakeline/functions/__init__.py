"""Column expressions: JSON payload handling, time formatting, money sums and code checks."""
