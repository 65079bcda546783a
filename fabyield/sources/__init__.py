"""Landing tables, text parsing and layered table storage."""
