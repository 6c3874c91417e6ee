"""Input tables, archives, workbooks and output sinks."""
