"""Table-level operators: filters, buckets, candles, series, correlation and matrices."""
