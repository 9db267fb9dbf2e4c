"""Column expressions for cleaning values and naming columns."""
