"""Sources and sinks: stored tables, raw OSM extracts, reports and map layers."""
