"""Sources and sinks: table loading, files, catalog tables, JDBC and streams."""
