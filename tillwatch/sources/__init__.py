"""Input definitions, stored tables and shared scratch storage."""
