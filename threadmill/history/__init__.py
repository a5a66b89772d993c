"""Change tracking across successive full exports and within a snapshot's event tables."""
