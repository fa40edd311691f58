"""Relational building blocks of the attribution, dedup and reporting jobs."""
