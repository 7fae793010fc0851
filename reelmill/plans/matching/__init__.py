"""Match cinema listing titles to catalogue ids and enrich them with ratings."""
