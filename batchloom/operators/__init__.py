"""DataFrame-to-DataFrame operators; they take column names and never create a session."""
