"""Column expressions: scores, bounds, prediction sets, deterministic randomness, coverage distributions and text."""
