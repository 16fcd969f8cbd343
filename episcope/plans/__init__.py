"""Indicator queries composed from the operators; each takes (spark, base)."""
