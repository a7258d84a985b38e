"""Set-based checks of the declared rules. Each returns violations, or no rows for valid data."""
