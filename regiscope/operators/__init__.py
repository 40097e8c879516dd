"""Generic DataFrame operators that take column names as parameters: projections,
filters, joins, label decoding, counts and quantiles, per-group ranking."""
