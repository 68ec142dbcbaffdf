"""A Spark warehouse for marketplace orders: landing, star schema, checks, reports, streams and models."""
