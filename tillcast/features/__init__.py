"""Daily features for the forecast models.

Each ``add_*`` function takes a DataFrame with one row per series and day and returns it with added feature columns.
"""
