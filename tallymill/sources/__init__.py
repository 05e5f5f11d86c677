"""Data sources and sinks: input tables, lookups, landing files and persisted tables."""
