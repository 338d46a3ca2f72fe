"""DataFrame -> DataFrame operators. Each takes and returns a DataFrame and
declares its work with built-in expressions so that Catalyst can prune
columns, push filters into the scan and plan partial aggregation."""
