"""DataFrame -> DataFrame jobs: validation, profiling, enrichment, reports, rankings, events."""
