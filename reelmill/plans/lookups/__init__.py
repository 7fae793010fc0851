"""Detail lookups: backlog, scheduling and quota usage."""
