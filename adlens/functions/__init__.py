"""Column expressions shared by the operators. Each returns a ``Column``."""
