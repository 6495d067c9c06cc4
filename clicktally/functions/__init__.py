"""Column expressions: per-row building blocks of the operators."""
