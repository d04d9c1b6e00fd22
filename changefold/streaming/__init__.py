"""Message streams and streaming replication."""
