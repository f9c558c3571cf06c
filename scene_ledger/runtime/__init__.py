"""Cluster utilities: intermediate tables, size checks, file access and concurrent actions."""
