"""DataFrame -> DataFrame operators: conforming, joins, reports, ranking and
data-quality checks."""
