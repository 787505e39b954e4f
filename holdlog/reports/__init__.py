"""Read-only reports on history, poll and source data, implemented as DataFrame transformations."""
