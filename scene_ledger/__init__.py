"""Spark jobs for a catalog of satellite scenes and the ledger of jobs that process them."""

__version__ = "0.1.0"
