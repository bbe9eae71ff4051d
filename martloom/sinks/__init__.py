"""Output sinks: text rendering, CSV snapshots, published tables and the run log."""
