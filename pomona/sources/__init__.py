"""Sources and sinks: stored tables, file-tree scans, staging and feature writers."""
