"""Weather time series and their joins to flights."""
