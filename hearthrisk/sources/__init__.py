"""Schemas, readers, writers and storage formats for models and tables."""
