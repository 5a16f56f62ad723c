"""Validate weekly deliveries of raw JSON lines and merge them into stored tables."""
