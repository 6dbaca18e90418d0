"""Sources and sinks: input tables, stored tables, databases, the search service and file streams."""
