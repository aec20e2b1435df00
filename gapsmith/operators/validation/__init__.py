"""Model validation using holdout sets, masked values and permutation tests."""
