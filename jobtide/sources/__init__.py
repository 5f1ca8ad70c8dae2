"""Sources and sinks: listing pages, JSON envelopes, bronze, silver, gold, JDBC."""
