"""Structured Streaming jobs: the transaction fact appended as raw files arrive, and the yearly
net flow kept current."""
