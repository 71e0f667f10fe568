"""Generic DataFrame operations that stay distributed regardless of group size."""
