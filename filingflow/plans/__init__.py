"""The filing-specific layers, reports, checks, loads and analyses."""
