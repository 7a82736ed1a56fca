"""Jobs and reports, each a function of (spark, source, **parameters) -> DataFrame."""
