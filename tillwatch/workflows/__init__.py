"""Reports on the scheduler's history of workflow runs and task attempts."""
