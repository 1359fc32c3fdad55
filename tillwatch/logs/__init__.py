"""Container logs: collection, date-partitioned storage, dashboards and analysis."""
