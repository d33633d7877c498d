"""The star schema: conformed dimensions with history and a point-in-time transaction fact."""
