"""Sources and sinks: staged text, TSV, JDBC, versioned state, serving table, archive."""
