"""Queries and jobs over the warehouse: analytics, data profiling, loads."""
