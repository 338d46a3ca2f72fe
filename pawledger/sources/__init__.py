"""Readers and writers: source tables, paged replies, CSV landing files and
published SQL tables."""
