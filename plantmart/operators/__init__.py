"""Generic DataFrame operators: cleaning, keys and dimension lookups."""
