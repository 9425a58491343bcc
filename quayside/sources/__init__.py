"""Sources and sinks: tables, topics and polled endpoints."""
