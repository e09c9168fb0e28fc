"""Table writes (replace, partition overwrite, upsert, column-wise merge), deduplication,
joins, aggregates, rankings and the standings sweep."""
