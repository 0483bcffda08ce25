"""Row-level column functions that do not require a shuffle."""
