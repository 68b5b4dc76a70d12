"""Column expressions shared by the operators: exact arithmetic, text and time."""
