"""Joins, ordered scans and graph operations that stay balanced under data skew."""
