"""Column expressions shared by the operators: parsing, rounding and formatting."""
