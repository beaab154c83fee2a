"""Column expressions: rule, text forms, tokens and codes."""
