"""Queries and jobs over a folder of source tables, each with its reference SQL beside it."""
