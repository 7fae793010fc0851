"""Readers and writers for input tables, maintained tables, text dumps, web services and warehouses."""
