"""Star-schema data marts on Spark: load voyages from operational tables and CSV feeds, answer cube and KPI queries."""
