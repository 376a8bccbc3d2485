"""Column-expression building blocks (geodesy, validity, text, shape keys)."""
