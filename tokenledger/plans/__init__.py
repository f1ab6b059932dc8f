"""The event store and the passes that build, extend and refresh it."""
