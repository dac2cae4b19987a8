"""DataFrame-to-DataFrame operators over hits and sessions."""
