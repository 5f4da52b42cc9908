"""Table readers, the current-version view, CSV export scanning and writers."""
