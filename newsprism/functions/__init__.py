"""Column expressions shared by the operators. Everything here builds Catalyst expressions."""
