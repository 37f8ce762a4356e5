"""Column expressions shared by the operators: rounding, ratios, distributions, text."""
