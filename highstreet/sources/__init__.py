"""Schemas, readers and writers. Paths can be any URI supported by a Hadoop file system."""
