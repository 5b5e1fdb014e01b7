"""Skew-tolerant joins, running totals, quantiles and graph algorithms."""
