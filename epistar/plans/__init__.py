"""Table models and analytical queries over the raw feeds."""
