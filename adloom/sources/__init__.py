"""Readers for landed tables, JSON exports and paginated ads API responses."""
