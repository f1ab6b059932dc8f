"""DataFrame operators over the stored event log and the tables derived from it."""
