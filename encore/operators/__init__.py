"""Relational building blocks: star transforms, keys, constraints and top-k."""
