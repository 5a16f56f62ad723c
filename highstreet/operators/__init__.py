"""Reusable DataFrame transformations that are independent of file locations."""
