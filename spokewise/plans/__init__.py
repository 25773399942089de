"""Multi-step jobs that read inputs, publish tables and return the published data."""
