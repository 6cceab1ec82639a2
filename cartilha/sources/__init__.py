"""Data sources and sinks: files, the message queue and the warehouse."""
