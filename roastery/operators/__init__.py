"""DataFrame operators: routing, totals, windows, lateness, joins, producer
progress, feed audits, sketches and result decoding."""
