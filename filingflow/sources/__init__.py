"""Sources and sinks: stored tables, landed API pages and the paged API itself."""
