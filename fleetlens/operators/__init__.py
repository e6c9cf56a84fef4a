"""DataFrame -> DataFrame operators of the fleet's data logic."""
