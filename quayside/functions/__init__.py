"""Column-level functions: message text, field capture, typing and JSON."""
