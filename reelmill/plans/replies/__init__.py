"""Parsing, validation and tracking of landed replies from the detail service."""
