"""Column expressions shared by the operators (tokenizing, time parsing)."""
