"""Spark jobs and reports over the exports of a local-business review site."""

__version__ = "0.1.0"
