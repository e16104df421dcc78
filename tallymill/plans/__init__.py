"""Query plan building blocks that keep partitions balanced under data skew."""
