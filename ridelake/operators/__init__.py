"""DataFrame -> DataFrame operators of the trip domain."""
