"""Relational building blocks: lineage, ranking, filters and the domain queries."""
