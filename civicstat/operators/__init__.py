"""Reusable DataFrame operators: series selection and alignment, text splitting, nearest-neighbour search."""
