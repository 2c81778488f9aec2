"""DataFrame transforms that take column names and frames, never paths."""
