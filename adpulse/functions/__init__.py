"""Column expressions used across the package."""
