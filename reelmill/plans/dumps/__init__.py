"""The publisher's title dumps: parsing, cleaning, profiling and history."""
