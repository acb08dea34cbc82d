"""Monitoring reports over the sync run log that callers maintain."""
