"""Data sources and sinks: topics, the store, snapshots and LLM clients."""
