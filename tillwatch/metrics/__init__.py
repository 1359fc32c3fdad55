"""Pipeline metrics: raw StatsD lines, labelled series and scraped samples."""
