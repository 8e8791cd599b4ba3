"""DataFrame -> DataFrame operators over the subscription tables."""
