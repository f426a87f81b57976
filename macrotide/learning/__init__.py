"""Machine learning models of trading behaviour. Each is deterministic for a given input."""
