"""Dashboard reports on sector performance and the health of the daily refresh."""
