"""Row operators: filters, aggregates, versions, validation and ordered
scans.  Each takes and returns DataFrames."""
