"""Streaming table sync. A micro-batch is not a full snapshot, so missing rows are not deleted."""
