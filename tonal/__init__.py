"""Keyword sentiment over comment archives and streams, as Spark DataFrame jobs."""
