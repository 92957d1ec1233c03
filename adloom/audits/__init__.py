"""Data quality checks: completeness, freshness, referential integrity and consistency."""
