"""Run events and the dataset lineage graph derived from them."""
