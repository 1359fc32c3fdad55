"""Multi-step pipelines: the daily transformation and the monitoring run."""
