"""A Spark warehouse for studying equity sector returns under macroeconomic regimes."""

__version__ = "0.1.0"
