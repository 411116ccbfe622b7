"""Reusable DataFrame operators: bars, ordering, grids and rotation metrics."""
