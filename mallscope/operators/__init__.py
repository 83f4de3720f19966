"""DataFrame -> DataFrame operators over the shopping-centre tables."""
