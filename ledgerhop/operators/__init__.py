"""Relational building blocks: version selection, conforming casts, audits."""
