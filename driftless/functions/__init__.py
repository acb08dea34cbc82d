"""Column expressions for comparing and summarizing values."""
