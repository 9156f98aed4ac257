"""Spatial reports based on distances between cities. Cities without valid coordinates are excluded."""
