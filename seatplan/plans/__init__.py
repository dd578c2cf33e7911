"""End-to-end jobs (I/O at the edges) and one entry point per query."""
