"""General-purpose DataFrame operators with no retail-specific logic."""
