"""DataFrame operators: quality rules, staging, keys, dimensions, facts, mart and audits."""
