"""Sources and sinks: raw feeds and layered warehouse tables."""
