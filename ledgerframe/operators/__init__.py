"""Reusable DataFrame operators, grouped by subject."""
