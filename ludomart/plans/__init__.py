"""Orchestration across layers: end-to-end refreshes, run status and table lookup by name."""
