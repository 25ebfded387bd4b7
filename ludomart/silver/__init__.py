"""Silver layer: typed, validated and deduplicated tables with one row per key."""
