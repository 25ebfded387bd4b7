"""Star schema reports. A game counts once, at full weight, in each of its genres and companies."""
