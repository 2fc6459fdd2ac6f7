"""Writers for cleaned lines, partitioned outputs and quarantine tables."""
