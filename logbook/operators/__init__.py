"""Batch operators over access logs and flight records (DataFrame in, DataFrame out)."""
