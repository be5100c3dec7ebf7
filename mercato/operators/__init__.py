"""DataFrame operators over the marketplace tables."""
