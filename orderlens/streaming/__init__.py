"""Incremental processing of the order-line feed as drop files arrive."""
