"""DataFrame-to-DataFrame operators. None creates a session, reads a path or collects rows."""
