"""Cinema listings: titles scraped from cinema pages and programme changes over time."""
