"""Column expressions shared by the operators (text, vector and scoring arithmetic)."""
