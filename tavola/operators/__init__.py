"""Reusable relational patterns built from DataFrame operations."""
