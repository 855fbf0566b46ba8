"""Feature tables for model training: bar features, index returns, macro data and their join."""
