"""Declarative data quality tests, failing-value reports and column profiles."""
