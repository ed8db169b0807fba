"""General DataFrame operators: ranking, joins, loading, quality, sketches, graphs."""
