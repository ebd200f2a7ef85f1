"""DataFrame operators: cleaning, joins, aggregates, reports and checks."""
