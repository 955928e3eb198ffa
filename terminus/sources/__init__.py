"""Schemas, readers and writers of the feed and the warehouse."""
