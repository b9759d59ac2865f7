"""Sources and sinks: raw tables, payload documents, versioned snapshots and CSV."""
