"""Metrics for clustering quality and agreement between segmentations."""
