"""Join, sort and graph operations that preserve parallelism under key skew."""
