"""Reusable relational operators built from the DataFrame API."""
