"""Data sources and sinks: the landing zone, file formats and versioned tables."""
