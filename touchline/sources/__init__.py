"""Sources and sinks: league feed files, CSV snapshots and published tables."""
