"""Column expressions shared by the parsers, operators and reports."""
