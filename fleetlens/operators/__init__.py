"""DataFrame -> DataFrame operators of the safety job."""
