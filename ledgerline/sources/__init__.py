"""Sources and sinks: delivered tables and text lines, CSV feeds, JDBC."""
