"""DataFrame-to-DataFrame operators: rules, rewrites, counters and profiles."""
