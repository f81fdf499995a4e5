"""Sources and sinks: topic records, document collections, JSON lines, files and JDBC."""
