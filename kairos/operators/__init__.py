"""Relational building blocks of the scheduling jobs (DataFrame to DataFrame)."""
