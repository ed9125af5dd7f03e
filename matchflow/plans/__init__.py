"""Jobs: compositions of sources, operators and sinks, with one entry point per query."""
