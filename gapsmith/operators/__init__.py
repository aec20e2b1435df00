"""Table operators: generic DataFrame transformations that work on arbitrary columns."""
