"""Analytics on contacts, leads and revenue over time."""
