"""DataFrame transformations, grouped by subject area."""
