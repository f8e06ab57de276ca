"""DataFrame operators: quality rules, conformance, keys, reports, profiles."""
