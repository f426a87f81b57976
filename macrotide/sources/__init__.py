"""Input table readers and parsers that convert landing zone files into raw table rows."""
