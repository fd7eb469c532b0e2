"""Column-expression helpers: the dump grammar and exact report arithmetic."""
