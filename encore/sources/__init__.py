"""Readers that turn input tables and raw JSON into staging rows."""
