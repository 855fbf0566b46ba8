"""General-purpose DataFrame operators that keep task sizes bounded under key skew."""
