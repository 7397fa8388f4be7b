"""Column expressions and skew-safe relational building blocks shared by the operators."""
