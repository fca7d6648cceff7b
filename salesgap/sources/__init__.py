"""Data sources and sinks: schema definitions, input tables and stored output tables."""
