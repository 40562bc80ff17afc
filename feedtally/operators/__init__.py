"""DataFrame operators: record parsing, metrics, merges and log analyses."""
