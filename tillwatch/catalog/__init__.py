"""The table catalog: schema scans, the manifest of declared models, and search."""
