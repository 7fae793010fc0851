"""Table maintenance: publish catalog tables and archive old pages and replies."""
