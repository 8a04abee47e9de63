"""Reading, loading, writing and snapshotting the stored HR tables."""
