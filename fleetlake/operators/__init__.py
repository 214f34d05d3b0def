"""DataFrame-to-DataFrame operators: conforming, cleaning, joins and reports."""
