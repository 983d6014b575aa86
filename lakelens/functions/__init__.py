"""Column expression helpers. Each maps input columns to an output column without a shuffle."""
