"""Gold layer: the star schema's dimension, bridge and fact tables, plus derived summary tables."""
