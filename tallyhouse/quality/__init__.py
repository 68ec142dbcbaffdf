"""Data quality: check reports, failing rows, reconciliation, profiling and quarantine."""
