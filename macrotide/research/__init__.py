"""Return, risk and regime analyses, built on one deduplicated bar per ticker and day."""
