"""Point-of-sale data: loading, staging, marts and reports."""
