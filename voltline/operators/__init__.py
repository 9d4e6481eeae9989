"""Relational building blocks shared by the views: filters, joins,
aggregations, windows and top-k."""
