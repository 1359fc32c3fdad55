"""Additional column functions composed from Spark built-ins."""
