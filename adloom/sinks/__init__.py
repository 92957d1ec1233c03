"""Sinks for warehouse tables, the fact table, per-client directories and relational databases."""
