"""DataFrame operators: filters, joins, sampling, aggregates, roles, features, models, scoring."""
