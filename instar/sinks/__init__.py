"""Data sinks: lake tables and serving stores with atomic updates."""
