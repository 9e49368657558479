"""Distributed classifier training."""
