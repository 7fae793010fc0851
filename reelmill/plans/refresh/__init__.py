"""The end-to-end daily refresh pipeline."""
