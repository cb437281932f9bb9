"""General-purpose DataFrame operators for city time series, robust to skew where one city has most of the rows."""
