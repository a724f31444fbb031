"""Structured Streaming jobs, following the naming and testing conventions of ``hearthrisk.plans``."""
