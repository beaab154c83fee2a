"""Sources and sinks of the audit."""
