"""Column expressions: list splitting, strict time parsing, week keys, chart dates."""
