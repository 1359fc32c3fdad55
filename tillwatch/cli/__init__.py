"""Command-line interface with one command per job, called by a scheduler or ``spark-submit``."""
