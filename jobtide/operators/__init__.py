"""DataFrame -> DataFrame steps: silver, gold, serving lookups and quality checks."""
