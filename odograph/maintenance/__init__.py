"""Incremental batch maintenance of stored tables. Every step is idempotent and can be rerun after an interruption."""
