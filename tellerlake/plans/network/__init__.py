"""Graph analytics on transfers and shared contact data."""
