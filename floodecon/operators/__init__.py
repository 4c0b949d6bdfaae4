"""DataFrame-to-DataFrame operators on flood cells, events and IO tables."""
