"""Movie table writes with schema evolution, and reports on the stored films."""
