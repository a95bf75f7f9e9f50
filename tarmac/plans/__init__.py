"""Composed plans: preparation, normalisation, the star schema and loading."""
