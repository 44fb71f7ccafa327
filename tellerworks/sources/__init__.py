"""Table readers and writers for input directories, text exports and the versioned store."""
