"""Panel operators: many series at once, one row per (keys..., pos)."""
