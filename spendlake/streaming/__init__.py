"""Structured Streaming versions of the statement load, the agency spend
report and the tender merge. Each job reads a landed table as a file stream,
keeps its progress (and state) in a checkpoint folder, and can be stopped
and restarted without losing or repeating input."""
