"""Client-facing tables over the stored facts: metrics, budgets, creatives and trends."""
