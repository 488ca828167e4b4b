"""Declared schemas and typed readers for the extract, manifest and event feed."""
