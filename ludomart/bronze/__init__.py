"""Bronze (raw) layer: decode landed API responses into daily snapshots and append-only logs."""
