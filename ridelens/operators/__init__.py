"""DataFrame-to-DataFrame operators: curation, reports, windows, ordering,
measures over reports, data quality profiles and stored-report readers."""
