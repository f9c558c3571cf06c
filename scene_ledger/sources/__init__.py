"""Table definitions and their constraints, readers, and the versioned store."""
