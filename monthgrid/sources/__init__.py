"""Sources and sinks: input tables, the XLSX decoder, discovery, CSV and table writers."""
