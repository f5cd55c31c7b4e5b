"""starforge: a PySpark engine that loads messy assignment feeds into an audited star schema."""

__version__ = "0.1.0"
