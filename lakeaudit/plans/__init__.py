"""Whole jobs: table comparison, environment comparison, description sync."""
