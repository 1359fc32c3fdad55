"""Skew-resistant DataFrame operators that Spark lacks. Work for one key can span multiple tasks."""
