"""Tests for the segmill package."""
