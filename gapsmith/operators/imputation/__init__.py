"""Missing value imputation methods. Observed values are never modified."""
