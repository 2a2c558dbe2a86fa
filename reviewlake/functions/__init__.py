"""Column expressions made of Spark built-ins: cleaning rules, labels, measures, JSON and text."""
