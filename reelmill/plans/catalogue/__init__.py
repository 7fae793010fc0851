"""Jobs that load, upsert, repair and reconcile the title id table."""
