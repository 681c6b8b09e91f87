"""DataFrame operators: selection, blocked scans, skew-safe joins, patterns,
counters, series and dashboard queries."""
