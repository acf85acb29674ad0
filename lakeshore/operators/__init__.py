"""Relational operators, aggregates and data-quality checks."""
