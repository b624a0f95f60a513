"""Sources and sinks: stored tables, landed trip files, CSV exports, the
city-partitioned trip store and report files."""
