"""Column expressions: time parsing and the warehouse measures."""
