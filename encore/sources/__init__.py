"""Readers and writers of the landed tables, as batch and as streams."""
