"""Graph reports on the friendship and co-review networks."""
