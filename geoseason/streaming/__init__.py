"""Fault-tolerant streaming jobs that incrementally update stored tables as photos arrive."""
