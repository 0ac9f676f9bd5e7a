"""Reusable relational building blocks, generic over column names."""
