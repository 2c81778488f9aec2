"""Reading and writing: source tables, zones, raw JSON lines, tar archives, JDBC."""
