"""Generic DataFrame operators that are table-agnostic and robust to key skew."""
