"""Individual pipeline steps that can be run in isolation to inspect their output."""
