"""Sources and sinks: landed tables, the event topic, the changelog and databases."""
