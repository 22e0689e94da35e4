"""Row-level column expressions for parsing raw values."""
