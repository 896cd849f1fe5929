"""Sources and sinks: landed tables, tick CSV files, external databases, generated orders."""
