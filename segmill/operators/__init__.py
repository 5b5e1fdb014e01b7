"""Reusable DataFrame transformations. This package does not read input or write output."""
