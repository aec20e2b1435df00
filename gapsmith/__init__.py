"""Profile, clean, merge, model and impute messy tables on Spark, and evaluate imputation quality."""

__version__ = "0.1.0"
