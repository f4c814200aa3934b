"""Table sources and sinks: declared-schema reads, stored tables, CSV export."""
