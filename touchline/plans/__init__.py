"""End-to-end jobs (batch, refresh, export) and the named queries over a data folder."""
