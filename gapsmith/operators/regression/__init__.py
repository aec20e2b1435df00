"""Single-predictor least-squares regression, batched over (target, predictor) pairs and groups.

Leave-one-out errors are derived from each row's leverage (the PRESS identity; Allen 1974) instead of
refitting once per row. An explicit refit is only needed for the rare row with leverage close to 1.
"""
