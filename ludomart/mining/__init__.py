"""Catalog data mining: similar games and names, studio graphs and frequent category sets."""
