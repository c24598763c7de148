"""Jobs: operators composed with sources and sinks, one function per query."""
