"""Entity resolution and deduplication for contacts and interactions."""
