"""End-to-end jobs: read tables from a data folder, run operators, write sinks."""
