"""Column expressions shared by the operators: exact money arithmetic, date keys, labels and JSON parsing."""
